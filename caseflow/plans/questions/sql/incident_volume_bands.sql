SELECT CASE WHEN direct > 20 THEN '>20' WHEN direct > 5 THEN '6-20' WHEN direct > 0 THEN '1-5' ELSE '0' END AS faixa,
       count(*) AS qtd_rj, sum(direct)::BIGINT AS incidentes,
       count(dias_distribuicao_processamento) AS com_proc,
       quantile_disc(dias_distribuicao_processamento, 0.5) AS mediana_proc,
       count(dias_duracao_processo_total) AS com_desfecho,
       quantile_disc(dias_duracao_processo_total, 0.5) AS mediana_duracao_total
FROM recoveries JOIN recovery_keys USING (numero_processo)
GROUP BY ALL
