WITH RECURSIVE spellings AS (
    SELECT tribunal_origem AS court, orgao_julgador_codigo AS code, count(*) AS cases,
           trim(regexp_replace(regexp_replace(translate(lower(orgao_julgador_nome), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc'),
                                              '[\x{0300}-\x{036F}]', '', 'g'), ' +', ' ', 'g'), ' ') AS name
    FROM court_cases
    WHERE orgao_julgador_codigo IS NOT NULL
    GROUP BY ALL
), reachable(court, code, other) AS (
    SELECT court, code, code FROM spellings
    UNION
    SELECT r.court, r.code, b.code
    FROM reachable r
    JOIN spellings a ON a.court = r.court AND a.code = r.other
    JOIN spellings b ON b.court = a.court AND b.name = a.name AND b.name <> ''
)
SELECT r.court AS tribunal_origem, r.code AS orgao_julgador_codigo, min(other) AS codigo_do_grupo,
       count(DISTINCT other) AS qtd_codigos, sum(cases)::BIGINT AS qtd_processos
FROM reachable r JOIN spellings s ON s.court = r.court AND s.code = r.other
GROUP BY ALL
