SELECT * EXCLUDE (complementos, ingestion_timestamp),
       coalesce(array_to_string(list_transform(complementos, lambda c: concat(c.nome, ': ', c.descricao)), ' | '), '')
           AS complementos_txt
FROM captured_movements
