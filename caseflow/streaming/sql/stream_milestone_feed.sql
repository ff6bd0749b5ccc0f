SELECT DISTINCT numero_processo, categoria_evento, data_movimento, regra_aplicada
FROM dated_milestones
WHERE data_movimento IS NOT NULL
