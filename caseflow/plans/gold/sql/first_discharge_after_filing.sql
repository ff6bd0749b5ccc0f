SELECT numero_processo, min(data_movimento) AS marco_baixa_definitiva
FROM court_cases JOIN movement_fact USING (numero_processo)
WHERE movimento_codigo = 22 AND data_movimento >= data_ajuizamento
GROUP BY ALL
