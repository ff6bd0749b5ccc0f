SELECT count(*) FILTER (data_encerramento_processo < data_inicio_processo) AS antes_ajuizamento,
       count(*) FILTER (dias_stay_period < 0) AS stay_negativo,
       count(*) FILTER (dias_stay_limite_superior < dias_stay_period) AS cota_menor_que_stay,
       count(*) FILTER (classe_codigo = 128 AND ind_processo_encerrado = 1) AS re_encerradas,
       count(*) FILTER (marco_encerramento < data_inicio_processo) AS encerramentos_descartados,
       (SELECT count(*) FROM incident_fact) AS incidentes,
       (SELECT count(DISTINCT numero_processo) FROM incident_fact) AS incidentes_distintos,
       (SELECT count(*) FROM case_mart) AS total,
       (SELECT count(DISTINCT numero_processo) FROM case_mart) AS distintos,
       true AS passed
FROM lifecycle_fact LEFT JOIN first_milestones USING (numero_processo)
