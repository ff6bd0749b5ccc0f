SELECT numero_processo, tribunal_origem, classe_codigo_mov, movimento_codigo, movimento_nome,
       CASE WHEN length(data_hora_raw) > 10 THEN 'dia_hora'
            WHEN length(data_hora_raw) = 10 THEN 'dia'
            WHEN length(data_hora_raw) = 7 THEN 'mes'
            WHEN length(data_hora_raw) = 4 THEN 'ano'
            ELSE 'invalida' END AS precisao_data,
       try_strptime(regexp_extract(data_hora_raw, '^\d{4}-\d{2}-\d{2}'), '%Y-%m-%d')::DATE AS data_movimento,
       precisao_data IN ('dia', 'dia_hora') AS precisao_suficiente,
       movimento_codigo IS NULL AS sem_codigo,
       coalesce(array_to_string(list_transform(complementos, lambda c: concat(c.nome, ': ', c.descricao)), ' | '), '')
           AS complementos_txt,
       ingestion_timestamp
FROM case_movements
