SELECT count(days) AS total_com_marco, count(*) FILTER (days = 15) AS no_piso_15,
       count(*) FILTER (days = 180) AS no_teto_180,
       round(1000 * no_piso_15 / nullif(total_com_marco, 0)) / 10 AS pct_piso,
       round(1000 * no_teto_180 / nullif(total_com_marco, 0)) / 10 AS pct_teto,
       round(10 * sum(off_edge) / count(off_edge)) / 10 AS media_sem_bordas,
       quantile_disc(off_edge, 0.5) AS mediana_sem_bordas
FROM (SELECT dias_distribuicao_processamento AS days, nullif(nullif(days, 15), 180) AS off_edge FROM recoveries)
