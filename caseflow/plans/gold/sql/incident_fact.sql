SELECT numero_processo, raiz, origem, classe_codigo::BIGINT AS classe_codigo, classe_nome, tribunal_origem,
       data_ajuizamento
FROM keyed_cases
WHERE classe_codigo IN (111, 114) AND data_ajuizamento IS NOT NULL
