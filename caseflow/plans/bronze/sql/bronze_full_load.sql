SELECT raw_payload, tribunal_origem,
       (SELECT max(fetched_at) FROM search_pages s WHERE s.run_id = p.run_id) AS ingestion_timestamp,
       doc_id, numero_processo
FROM accepted_pages p JOIN response_hits USING (response_id)
WHERE run_kind = 'full'
