SELECT * EXCLUDE (ingestion_timestamp), count(*) AS qtd_ocorrencias FROM cleaned_movements GROUP BY ALL
