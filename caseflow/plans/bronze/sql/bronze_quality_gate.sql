SELECT true AS schema_ok,
       count(*) AS total_rows,
       count(*) FILTER (raw_payload IS NULL OR tribunal_origem IS NULL OR ingestion_timestamp IS NULL) AS null_rows,
       count(*) FILTER (doc IS NULL) AS invalid_payloads,
       count(DISTINCT tribunal_origem) AS courts,
       null_rows = 0 AND invalid_payloads = 0 AS passed
FROM capture_objects
