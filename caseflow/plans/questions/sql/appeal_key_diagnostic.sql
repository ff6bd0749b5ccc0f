SELECT count(*) AS total_agravos,
       count(*) FILTER (raiz IN (SELECT raiz FROM recovery_keys)) AS agravos_mesma_raiz,
       count(*) FILTER (origem IN (SELECT origem FROM recovery_keys)) AS agravos_origem_de_vara_rj,
       count(DISTINCT origem) AS origens_distintas_agravos,
       (SELECT count(DISTINCT origem) FROM recovery_keys) AS origens_distintas_rj
FROM keyed_cases
WHERE classe_codigo = 202
