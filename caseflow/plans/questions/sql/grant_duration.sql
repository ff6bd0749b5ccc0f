SELECT count(*) AS total_rj, count(days) AS com_marco_identificavel, count(*) FILTER (days < 0) AS excl_negativos,
       count(valid) AS qtd_processos, min(valid) AS minimo_dias,
       round(10 * sum(valid) / count(valid)) / 10 AS media_dias,
       quantile_disc(valid, 0.5) AS mediana_dias, quantile_disc(valid, 0.9) AS p90_dias
FROM (SELECT dias_distribuicao_processamento AS days, if(days >= 0, days, NULL) AS valid FROM recoveries)
