SELECT codigo_origem, codigo_destino, count(*) AS passos, count(DISTINCT numero_processo) AS processos,
       round(10 * sum(days) / count(*)) / 10 AS media_dias, quantile_disc(days, 0.5) AS mediana_dias
FROM (
    SELECT numero_processo, movimento_codigo AS codigo_origem, lead(movimento_codigo) OVER history AS codigo_destino,
           (lead(data_movimento) OVER history - data_movimento)::INTEGER AS days
    FROM (SELECT DISTINCT numero_processo, data_movimento, movimento_codigo FROM movement_fact)
    WHERE data_movimento IS NOT NULL AND movimento_codigo IS NOT NULL
    WINDOW history AS (PARTITION BY numero_processo ORDER BY data_movimento, movimento_codigo)
)
WHERE codigo_destino IS NOT NULL
GROUP BY ALL
