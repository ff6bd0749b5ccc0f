SELECT raw_payload, tribunal_origem, ingestion_timestamp,
       CASE WHEN raw_payload IS NULL THEN 'null_payload'
            WHEN doc IS NULL THEN 'not_json_object'
            ELSE 'no_case_number' END AS reason
FROM capture_objects
WHERE coalesce(json_extract_string(doc, '$.numeroProcesso'), '') = ''
