SELECT eh_especializada, count(*) AS total_rj, count(to_grant) AS com_processamento,
       round(1000 * count(to_grant) / count(*)) / 10 AS pct_cobertura_proc,
       quantile_disc(valid, 0.25) AS p25_proc, quantile_disc(valid, 0.5) AS mediana_proc,
       quantile_disc(valid, 0.9) AS p90_proc, round(10 * sum(valid) / count(valid)) / 10 AS media_proc,
       count(to_end) AS com_duracao_total, quantile_disc(to_end, 0.5) AS mediana_duracao,
       quantile_disc(to_end, 0.9) AS p90_duracao, round(10 * sum(to_end) / count(to_end)) / 10 AS media_duracao
FROM (
    SELECT eh_especializada, dias_distribuicao_processamento AS to_grant, if(to_grant >= 0, to_grant, NULL) AS valid,
           dias_duracao_processo_total AS to_end
    FROM recoveries
)
GROUP BY ALL
