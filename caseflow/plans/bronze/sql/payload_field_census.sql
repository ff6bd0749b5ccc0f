SELECT tribunal_origem, field, count(*) AS documents,
       count(*) FILTER (json_type(doc, '/' || field) = 'NULL') AS null_values,
       field IN ('id', 'numeroProcesso', 'dataAjuizamento', 'grau', 'classe', 'sistema', 'formato',
                 'orgaoJulgador', 'assuntos', 'movimentos') AS in_schema
FROM (SELECT tribunal_origem, doc, unnest(list_distinct(json_keys(doc))) AS field FROM capture_objects)
GROUP BY tribunal_origem, field
