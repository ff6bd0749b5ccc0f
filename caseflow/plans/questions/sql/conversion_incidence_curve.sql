WITH spells AS (
    SELECT classe_codigo::BIGINT AS classe_codigo,
           least(data_decretacao_falencia, if(data_extincao < data_ajuizamento, NULL, data_extincao),
                 data_encerramento_processo, DATE '2026-09-02') AS last_day,
           last_day <= DATE '2026-09-01' AS ended,
           ended AND last_day = data_decretacao_falencia AS converted,
           (least(last_day, DATE '2026-09-01') - data_ajuizamento)::INTEGER AS dias
    FROM court_cases JOIN case_outcomes USING (numero_processo)
    WHERE classe_codigo IN (128, 129) AND data_ajuizamento BETWEEN DATE '2005-06-09' AND DATE '2026-09-01'
      AND (data_decretacao_falencia IS NULL OR data_decretacao_falencia >= data_ajuizamento)
), days AS (
    SELECT classe_codigo, dias, count(*) FILTER (ended) AS endings, count(*) FILTER (converted) AS convoladas,
           (SELECT count(*) FROM spells o WHERE o.classe_codigo = s.classe_codigo AND o.dias >= s.dias) AS em_risco
    FROM spells s
    GROUP BY classe_codigo, dias
), steps AS (
    SELECT *, convoladas / em_risco * (
        SELECT coalesce(product(1 - o.endings / o.em_risco), 1) FROM days o
        WHERE o.classe_codigo = d.classe_codigo AND o.dias < d.dias
    ) AS step
    FROM days d
    WHERE convoladas > 0
)
SELECT classe_codigo, dias, em_risco, convoladas,
       sum(step) OVER (PARTITION BY classe_codigo ORDER BY dias) AS taxa_acumulada
FROM steps
