SELECT count(*) AS total_rj, count(data_primeira_tutela) AS com_tutela,
       round(1000 * com_tutela / nullif(total_rj, 0)) / 10 AS pct_rj_com_tutela,
       count(*) FILTER (data_primeira_tutela = data_ajuizamento) AS tutela_no_ajuizamento,
       quantile_disc((data_primeira_tutela - data_ajuizamento)::INTEGER, 0.5) AS mediana_dias_ajuizamento_tutela,
       count(data_primeira_tutela) FILTER (data_processamento_efetivo IS NULL) AS com_tutela_sem_processamento_datado
FROM recoveries
