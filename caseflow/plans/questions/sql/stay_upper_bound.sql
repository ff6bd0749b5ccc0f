SELECT count(bound) AS com_cota, round(10 * sum(bound) / com_cota) / 10 AS media_cota,
       quantile_disc(bound, 0.5) AS mediana_cota, quantile_disc(bound, 0.9) AS p90_cota,
       round(1000 * count(*) FILTER (bound > 180) / nullif(com_cota, 0)) / 10 AS pct_cota_acima_180
FROM (SELECT dias_stay_limite_superior AS bound FROM recoveries)
