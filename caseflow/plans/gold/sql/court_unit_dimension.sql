SELECT row_number() OVER (ORDER BY orgao_julgador_codigo, tribunal_sigla)::INTEGER AS sk_orgao_julgador, *,
       regexp_matches(lower(orgao_julgador_nome), 'falencia|empresarial|recupera') AS eh_especializada
FROM (
    SELECT orgao_julgador_codigo, orgao_julgador_nome, tribunal_origem AS tribunal_sigla,
           min(municipio_ibge_codigo) AS municipio_ibge_codigo,
           (count(orgao_julgador_nome) OVER unit)::INTEGER AS qtd_variantes_nome
    FROM court_cases
    WHERE orgao_julgador_codigo IS NOT NULL
    GROUP BY orgao_julgador_codigo, orgao_julgador_nome, tribunal_origem
    WINDOW unit AS (PARTITION BY orgao_julgador_codigo, tribunal_origem)
    QUALIFY 1 = row_number() OVER (unit ORDER BY count(orgao_julgador_nome) DESC, orgao_julgador_nome)
)
