SELECT orgao_julgador_codigo, orgao_julgador_nome, tribunal_origem AS tribunal_sigla, municipio_ibge_codigo,
       count(*) AS qtd_processos
FROM court_cases
GROUP BY ALL
