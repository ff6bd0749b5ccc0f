SELECT count(*) AS total_rj, count(data_processamento_efetivo) AS com_concessao,
       count(data_decretao_falencia) AS convoladas,
       round(10000 * convoladas / nullif(total_rj, 0)) / 100 AS taxa_bruta_pct,
       round(10000 * count(data_decretao_falencia) FILTER (data_processamento_efetivo IS NOT NULL)
             / nullif(com_concessao, 0)) / 100 AS taxa_condicionada_pct,
       quantile_disc(dias_ate_convolucao, 0.5) AS mediana_dias_ate_convolacao,
       round(10 * sum(dias_ate_convolucao) / count(dias_ate_convolucao)) / 10 AS media_dias_ate_convolacao,
       round(1000 * count(data_decretao_falencia) FILTER (data_processamento_efetivo IS NULL)
             / nullif(convoladas, 0)) / 10 AS pct_convolacao_antes_da_concessao
FROM recoveries
