SELECT tribunal_origem, source_ts, doc_id,
       ((row_number() OVER court - 1) // 2500 + 1)::INTEGER AS page_no,
       ((row_number() OVER court - 1) % 2500 + 1)::INTEGER AS posicao,
       row_number() OVER court % 2500 = 0 OR lead(doc_id) OVER court IS NULL AS is_cursor
FROM (
    SELECT DISTINCT tribunal_origem, json_extract_string(doc, '/@timestamp') AS source_ts,
           json_extract_string(doc, '$.id') AS doc_id
    FROM capture_objects
)
WHERE tribunal_origem IS NOT NULL AND source_ts IS NOT NULL AND doc_id IS NOT NULL
WINDOW court AS (PARTITION BY tribunal_origem ORDER BY source_ts, doc_id)
