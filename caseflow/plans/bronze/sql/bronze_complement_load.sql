SELECT tribunal_origem,
       count(*) FILTER (run_kind = 'full') AS rows_before,
       count(*) FILTER (run_kind = 'complement') AS rows_added,
       count(*) AS total_processos,
       min(ingestion_timestamp) AS primeira_ingestao,
       max(ingestion_timestamp) AS ultima_ingestao
FROM landed_captures
GROUP BY ALL
