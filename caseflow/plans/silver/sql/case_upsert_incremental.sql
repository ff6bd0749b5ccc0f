-- Each quarter outranks those before it, and the undated batch counts only where it inserts the case.
SELECT c.*, w.ingestion_timestamp,
       (SELECT greatest(count(DISTINCT date_trunc('quarter', t.ingestion_timestamp AT TIME ZONE 'UTC')), 1)
        FROM typed_captures t WHERE t.numero_processo = c.numero_processo)::INTEGER AS qtd_versoes
FROM silver_cases c JOIN winning_captures w USING (numero_processo)
