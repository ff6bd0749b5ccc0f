SELECT response_id, posicao::INTEGER AS posicao, json_extract(hit, '$._source')::VARCHAR AS raw_payload,
       json_extract_string(hit, '$._source.id') AS doc_id,
       json_extract_string(hit, '$._source.numeroProcesso') AS numero_processo
FROM (
    SELECT response_id, unnest(hit_list) AS hit, generate_subscripts(hit_list, 1) AS posicao
    FROM distinct_responses
)
WHERE json_type(hit, '$._source') = 'OBJECT'
