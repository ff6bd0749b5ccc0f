-- The raw table after both loads.
SELECT raw_payload, tribunal_origem, ingestion_timestamp, 'full' AS run_kind FROM bronze_full_load
UNION ALL
SELECT raw_payload, tribunal_origem, fetched_at, run_kind
FROM accepted_pages JOIN response_hits USING (response_id)
WHERE run_kind = 'complement'
