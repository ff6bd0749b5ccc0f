SELECT numero_processo, min(data_movimento) AS marco_proc_proxy
FROM court_cases JOIN movement_fact USING (numero_processo)
WHERE movimento_codigo = 11010 AND data_movimento - data_ajuizamento BETWEEN 15 AND 180
GROUP BY ALL
