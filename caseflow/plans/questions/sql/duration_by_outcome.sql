SELECT cenario_desfecho, count(*) AS n, quantile_disc(dias_duracao_processo_total, 0.5) AS mediana_total,
       quantile_disc(dias_stay_period, 0.5) AS mediana_stay
FROM recoveries
WHERE dias_duracao_processo_total >= 0
GROUP BY ALL
