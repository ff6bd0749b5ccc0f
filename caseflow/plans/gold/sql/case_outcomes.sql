SELECT numero_processo, marco_homologacao AS data_homologacao_prj, marco_falencia AS data_decretacao_falencia,
       marco_extincao AS data_extincao,
       CASE WHEN marco_encerramento >= data_ajuizamento THEN marco_encerramento
            ELSE marco_baixa_definitiva END AS data_encerramento_processo,
       coalesce(marco_homologacao, marco_falencia, marco_extincao, data_encerramento_processo) AS evento_fim,
       CASE WHEN marco_homologacao IS NOT NULL THEN 'homologacao_plano'
            WHEN marco_falencia IS NOT NULL THEN 'decretao_falencia'
            WHEN marco_extincao IS NOT NULL THEN 'extincao'
            WHEN data_encerramento_processo IS NOT NULL THEN 'encerramento'
            ELSE 'ativo' END AS cenario_desfecho,
       least(marco_homologacao, marco_falencia) AS data_fim_stay
FROM court_cases
LEFT JOIN first_milestones USING (numero_processo)
LEFT JOIN first_discharge_after_filing USING (numero_processo)
