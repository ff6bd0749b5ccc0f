SELECT count(*) AS total_re, count(data_homologacao_plano) AS com_homologacao,
       count(*) FILTER (state = 'bankrupt') AS convoluidas_falencia,
       count(*) FILTER (state = 'closed') AS encerradas_sem_convolacao,
       count(*) FILTER (state = 'open') AS em_andamento,
       round(1000 * convoluidas_falencia / nullif(total_re, 0)) / 10 AS pct_convoluidas,
       round(1000 * encerradas_sem_convolacao / nullif(total_re, 0)) / 10 AS pct_encerradas,
       round(1000 * em_andamento / nullif(total_re, 0)) / 10 AS pct_em_andamento,
       quantile_disc((DATE '2026-09-01' - data_ajuizamento)::INTEGER, 0.5) FILTER (state = 'open')
           AS mediana_dias_em_andamento_ate_corte
FROM (
    SELECT *, CASE WHEN data_decretao_falencia IS NOT NULL THEN 'bankrupt'
                   WHEN data_encerramento IS NOT NULL THEN 'closed'
                   ELSE 'open' END AS state
    FROM out_of_court_recoveries
)
