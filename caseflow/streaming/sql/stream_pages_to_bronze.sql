SELECT response_id, posicao, tribunal_origem, fetched_at AS ingestion_timestamp, raw_payload, doc_id, numero_processo
FROM distinct_responses JOIN response_hits USING (response_id)
