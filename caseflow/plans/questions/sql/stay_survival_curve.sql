WITH spells AS (
    SELECT eh_especializada, dias_stay_period IS NOT NULL AS ended,
           coalesce(dias_stay_period, dias_stay_limite_superior,
                    DATE '2026-09-01' - data_processamento_efetivo)::INTEGER AS dias
    FROM recoveries
    WHERE data_processamento_efetivo <= DATE '2026-09-01'
      AND (data_fim_stay IS NULL OR data_fim_stay >= data_processamento_efetivo)
), steps AS (
    SELECT eh_especializada, dias,
           (SELECT count(*) FROM spells o
            WHERE o.eh_especializada IS NOT DISTINCT FROM s.eh_especializada AND o.dias >= s.dias) AS em_risco,
           count(*) AS terminados
    FROM spells s
    WHERE ended
    GROUP BY eh_especializada, dias
)
SELECT *, product(1 - terminados / em_risco) OVER (PARTITION BY eh_especializada ORDER BY dias) AS sobrevivencia
FROM steps
