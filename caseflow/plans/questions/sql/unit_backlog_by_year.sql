WITH spans AS (
    SELECT tribunal_origem, orgao_julgador_codigo, year(data_ajuizamento) AS filed,
           if(year(evento_fim) < filed, filed, year(evento_fim)) AS ended
    FROM court_cases JOIN case_outcomes USING (numero_processo)
    WHERE orgao_julgador_codigo IS NOT NULL AND year(data_ajuizamento) BETWEEN 1995 AND 2026
), years AS (
    SELECT tribunal_origem, orgao_julgador_codigo, unnest(range(min(filed), 2027))::INTEGER AS ano
    FROM spans
    GROUP BY tribunal_origem, orgao_julgador_codigo
)
SELECT tribunal_origem, orgao_julgador_codigo, ano, count(*) FILTER (filed = ano) AS ajuizados,
       count(*) FILTER (ended = ano) AS encerrados,
       count(*) FILTER (filed <= ano AND (ended IS NULL OR ended > ano)) AS acervo
FROM years JOIN spans USING (tribunal_origem, orgao_julgador_codigo)
GROUP BY ALL
