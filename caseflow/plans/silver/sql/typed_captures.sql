-- The usable captures. An integer is cast from its JSON text, so a quoted one becomes null.
SELECT json_extract_string(doc, '$.id') AS doc_id,
       json_extract_string(doc, '$.numeroProcesso') AS numero_processo,
       tribunal_origem,
       ingestion_timestamp,
       json_extract_string(doc, '$.grau') AS grau_jurisdicao,
       try_cast(json_extract(doc, '$.classe.codigo')::VARCHAR AS INTEGER) AS classe_codigo,
       json_extract_string(doc, '$.classe.nome') AS classe_nome,
       json_extract_string(doc, '$.sistema.nome') AS sistema_processual,
       json_extract_string(doc, '$.formato.nome') AS formato_processo,
       json_extract_string(doc, '$.dataAjuizamento') AS data_ajuizamento_raw,
       try_cast(json_extract(doc, '$.orgaoJulgador.codigo')::VARCHAR AS INTEGER) AS orgao_julgador_codigo,
       json_extract_string(doc, '$.orgaoJulgador.nome') AS orgao_julgador_nome,
       try_cast(json_extract(doc, '$.orgaoJulgador.codigoMunicipioIBGE')::VARCHAR AS BIGINT) AS municipio_ibge_codigo,
       coalesce(json_array_length(doc, '$.assuntos'), 0)::INTEGER AS qtd_assuntos,
       coalesce(json_array_length(doc, '$.movimentos'), 0)::INTEGER AS qtd_movimentos,
       doc
FROM capture_objects
WHERE json_extract_string(doc, '$.numeroProcesso') <> ''
