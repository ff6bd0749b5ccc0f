-- The rank-sum test from mid-ranks, with the variance of drawing ranks without replacement.
WITH measured AS (
    SELECT eh_especializada, 'processamento' AS metrica, dias_distribuicao_processamento AS days FROM recoveries
    UNION ALL
    SELECT eh_especializada, 'duracao_total', dias_duracao_processo_total FROM recoveries
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY metrica ORDER BY days)
              + (count(*) OVER (PARTITION BY metrica, days) - 1) / 2 AS place
    FROM measured
    WHERE days >= 0 AND eh_especializada IS NOT NULL
), tested AS (
    SELECT metrica, count(*) FILTER (eh_especializada) AS n_especializada,
           count(*) FILTER (NOT eh_especializada) AS n_generica,
           (sum(place) FILTER (NOT eh_especializada) - n_generica * avg(place))
               / nullif(sqrt(n_especializada * n_generica * var_samp(place) / count(*)), 0) AS score
    FROM ranked
    GROUP BY metrica
)
SELECT metrica, n_especializada, n_generica, round(score, 3) AS z, abs(score) >= 1.96 AS significativo
FROM tested
WHERE score IS NOT NULL
