SELECT tribunal_origem, strftime(data_movimento, '%Y-%m') AS ano_mes, count(*) AS movimentos,
       count(*) FILTER (movimento_codigo = 202) AS falencias,
       count(*) FILTER (movimento_codigo IN (22, 456)) AS extincoes,
       count(*) FILTER ((ingestion_timestamp AT TIME ZONE 'UTC')::DATE - data_movimento > 30) AS atrasados
FROM cleaned_movements
GROUP BY ALL
