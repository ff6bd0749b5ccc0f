SELECT count(data_processamento_efetivo) AS com_processamento, count(dias_stay_period) AS com_fim_stay,
       round(1000 * count(*) FILTER (dias_stay_period > 180) / nullif(com_fim_stay, 0)) / 10 AS pct_acima_180,
       round(10 * sum(dias_stay_period) / com_fim_stay) / 10 AS media_dias,
       quantile_disc(dias_stay_period, 0.5) AS mediana_dias, quantile_disc(dias_stay_period, 0.9) AS p90_dias
FROM recoveries
