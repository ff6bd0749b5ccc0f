-- Every capture, with its payload as doc if that is a JSON object.
SELECT *, CASE WHEN json_valid(raw_payload) AND regexp_matches(raw_payload, '^\s*\{') THEN raw_payload END AS doc
FROM case_captures
