SELECT if(escopo_lei_atual, 'Lei 11.101/2005', 'Lei 7.661/1945 (antiga)') AS regime_legal, count(*) AS qtd_falencias,
       round(10 * sum(dias_duracao_falencia) / count(*)) / 10 AS media_dias,
       quantile_disc(dias_duracao_falencia, 0.5) AS mediana_dias,
       quantile_disc(dias_duracao_falencia, 0.25) AS p25_dias,
       quantile_disc(dias_duracao_falencia, 0.9) AS p90_dias
FROM case_mart
WHERE classe_codigo = 108 AND dias_duracao_falencia >= 0
GROUP BY ALL
