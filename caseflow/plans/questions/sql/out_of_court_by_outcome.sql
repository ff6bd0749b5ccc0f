SELECT cenario_desfecho, count(*) AS n, quantile_disc(dias_duracao_processo_total, 0.5) AS mediana_duracao_dias,
       round(10 * sum(qtd_impugnacoes) / count(*)) / 10 AS media_impugnacoes,
       count(*) FILTER (qtd_impugnacoes > 0) AS com_impugnacao
FROM out_of_court_recoveries
GROUP BY ALL
