SELECT count(*) AS total_re, count(data_homologacao_plano) AS homologadas,
       count(data_homologacao_plano) FILTER (qtd_impugnacoes = 0) AS homologadas_sem_impugnacao,
       round(10000 * homologadas / nullif(total_re, 0)) / 100 AS taxa_homologacao_pct,
       round(10000 * homologadas_sem_impugnacao / nullif(homologadas, 0)) / 100 AS pct_sem_impugnacao
FROM out_of_court_recoveries
