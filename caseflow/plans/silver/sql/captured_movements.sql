-- The movements of the winning captures in the shape of case_movements, with their position.
SELECT numero_processo, coalesce(posicao, 0)::INTEGER AS posicao, tribunal_origem, classe_codigo AS classe_codigo_mov,
       try_cast(json_extract(movement, '$.codigo')::VARCHAR AS INTEGER) AS movimento_codigo,
       json_extract_string(movement, '$.nome') AS movimento_nome,
       json_extract_string(movement, '$.dataHora') AS data_hora_raw,
       list_transform(json_extract(movement, '$.complementosTabelados[*]'), lambda entry: {
           'nome': json_extract_string(entry, '$.nome'),
           'descricao': json_extract_string(entry, '$.descricao')
       }) AS complementos,
       ingestion_timestamp
FROM winning_captures
LEFT JOIN (
    SELECT numero_processo, unnest(history) AS movement, generate_subscripts(history, 1) AS posicao
    FROM (SELECT numero_processo, json_extract(doc, '$.movimentos[*]') AS history FROM winning_captures)
) USING (numero_processo)
