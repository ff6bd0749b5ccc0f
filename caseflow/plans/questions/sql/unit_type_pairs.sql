-- Every pair of a specialised and a general recovery; a win of the first scores 2 and a tie 1.
WITH measured AS (
    SELECT *, 'processamento' AS metrica, dias_distribuicao_processamento AS days FROM recoveries
    UNION ALL
    SELECT *, 'duracao_total', dias_duracao_processo_total FROM recoveries
)
SELECT metrica, s.numero_processo AS specialised, g.numero_processo AS general,
       if(s.tribunal_origem = g.tribunal_origem, s.tribunal_origem, NULL) AS shared_court,
       1 + sign(g.days - s.days) AS score
FROM measured s JOIN measured g USING (metrica)
WHERE s.eh_especializada AND NOT g.eh_especializada AND s.days >= 0 AND g.days >= 0
