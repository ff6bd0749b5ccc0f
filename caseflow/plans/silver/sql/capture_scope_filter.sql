SELECT doc_id, numero_processo, tribunal_origem, ingestion_timestamp, data_ajuizamento,
       list_min(list_filter(
           list_transform(json_extract(doc, '$.assuntos[*].codigo'), lambda code: try_cast(code::VARCHAR AS INTEGER)),
           lambda code: code BETWEEN 4992 AND 4997
       )) AS assunto_codigo
FROM dated_captures
WHERE data_ajuizamento >= DATE '1995-01-01' AND assunto_codigo IS NOT NULL
