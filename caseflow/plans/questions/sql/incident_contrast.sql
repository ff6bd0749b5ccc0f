SELECT if(direct > 0, 'com incidente', 'sem incidente') AS grupo, count(*) AS qtd_rj,
       count(dias_distribuicao_processamento) AS com_proc,
       quantile_disc(dias_distribuicao_processamento, 0.5) AS mediana_proc,
       count(dias_duracao_processo_total) AS com_desfecho,
       quantile_disc(dias_duracao_processo_total, 0.5) AS mediana_duracao_total
FROM recoveries JOIN recovery_keys USING (numero_processo)
GROUP BY ALL
