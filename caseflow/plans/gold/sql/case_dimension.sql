SELECT row_number() OVER (ORDER BY numero_processo) AS sk_processo, numero_processo,
       tribunal_origem AS tribunal_sigla, grau_jurisdicao, c.classe_codigo::BIGINT AS classe_codigo, classe_nome,
       data_ajuizamento,
       if(data_ajuizamento >= DATE '2005-06-09', 'Lei 11.101/2005', 'Lei 7.661/1945 (legado)') AS regime_legal,
       data_ajuizamento >= DATE '2005-06-09' AS escopo_lei_atual,
       (SELECT min(k.sk_classe) FROM class_dimension k WHERE k.classe_codigo = c.classe_codigo) AS sk_classe,
       u.sk_orgao_julgador,
       CASE WHEN year(data_ajuizamento) BETWEEN 1995 AND 2027
            THEN strftime(data_ajuizamento, '%Y%m%d')::INTEGER END AS sk_tempo_ajuizamento
FROM court_cases c
LEFT JOIN court_unit_dimension u
       ON u.orgao_julgador_codigo = c.orgao_julgador_codigo AND u.tribunal_sigla = c.tribunal_origem
