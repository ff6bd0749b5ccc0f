SELECT row_number() OVER (ORDER BY classe_codigo, classe_nome NULLS FIRST)::INTEGER AS sk_classe, *
FROM (SELECT DISTINCT classe_codigo::BIGINT AS classe_codigo, classe_nome FROM court_cases)
WHERE classe_codigo IS NOT NULL
