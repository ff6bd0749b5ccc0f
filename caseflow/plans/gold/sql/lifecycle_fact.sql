SELECT sk_processo, sk_classe, sk_orgao_julgador, sk_tempo_ajuizamento AS sk_tempo, numero_processo, tribunal_sigla,
       classe_codigo, classe_nome, cenario_desfecho, ind_deferido,
       (data_decretacao_falencia IS NOT NULL)::INTEGER AS ind_falencia,
       (evento_fim IS NOT NULL)::INTEGER AS ind_processo_encerrado,
       data_ajuizamento AS data_inicio_processo, data_deferimento_rj, fonte_deferimento, data_fim_stay,
       data_homologacao_prj, data_decretacao_falencia, NULL::DATE AS data_sentenca_acordao,
       data_encerramento_processo, marco_tutela AS data_primeira_tutela, evento_fim, dias_ate_deferimento_rj,
       if(data_fim_stay < data_deferimento_rj, NULL, data_fim_stay - data_deferimento_rj)::INTEGER AS dias_stay_period,
       if(evento_fim < data_deferimento_rj, NULL, evento_fim - data_deferimento_rj)::INTEGER
           AS dias_stay_limite_superior,
       (data_decretacao_falencia - data_ajuizamento)::INTEGER AS dias_ate_falencia,
       (coalesce(data_encerramento_processo, data_extincao) - data_decretacao_falencia)::INTEGER
           AS dias_duracao_falencia,
       (evento_fim - data_ajuizamento)::INTEGER AS dias_tramitacao_total,
       coalesce(dias_stay_period > 180, false)::INTEGER AS ind_stay_period_excedido_180d
FROM case_dimension
JOIN grant_cascade USING (numero_processo)
JOIN case_outcomes USING (numero_processo)
LEFT JOIN first_milestones USING (numero_processo)
