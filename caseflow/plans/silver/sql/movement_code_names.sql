SELECT movimento_codigo, count(movimento_nome) AS qtd_nomes,
       coalesce(string_agg(movimento_nome, ', ' ORDER BY movimento_nome), '') AS nomes
FROM (SELECT DISTINCT movimento_codigo, movimento_nome FROM case_movements WHERE movimento_codigo IS NOT NULL)
GROUP BY ALL
UNION ALL
SELECT code, 0, '(não encontrado: código ' || code || ')'
FROM (VALUES (22), (202), (456), (466), (11010), (12444)) AS expected(code)
WHERE NOT EXISTS (SELECT 1 FROM case_movements WHERE movimento_codigo = code)
