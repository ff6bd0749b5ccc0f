-- The recoveries with their link key and the number of creditor incidents that share it.
SELECT numero_processo, raiz, origem, data_ajuizamento,
       (SELECT count(*) FROM keyed_cases i
        WHERE i.classe_codigo IN (111, 114, 38) AND i.raiz = r.raiz AND i.origem = r.origem) AS direct
FROM keyed_cases r
WHERE classe_codigo = 129 AND data_ajuizamento >= DATE '2005-06-09'
