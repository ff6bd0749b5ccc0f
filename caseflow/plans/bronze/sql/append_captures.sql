SELECT tribunal_origem, count(*) AS total_processos,
       min(ingestion_timestamp) AS primeira_ingestao, max(ingestion_timestamp) AS ultima_ingestao
FROM (SELECT DISTINCT * FROM case_captures)
GROUP BY ALL
