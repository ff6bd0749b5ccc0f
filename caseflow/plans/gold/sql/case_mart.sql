SELECT numero_processo, f.classe_codigo, f.classe_nome, escopo_lei_atual, eh_especializada, data_ajuizamento,
       data_deferimento_rj AS data_processamento_efetivo, fonte_deferimento,
       dias_ate_deferimento_rj AS dias_distribuicao_processamento, data_fim_stay, cenario_desfecho, dias_stay_period,
       dias_stay_limite_superior, ind_stay_period_excedido_180d, data_homologacao_prj AS data_homologacao_plano,
       data_decretacao_falencia AS data_decretao_falencia, dias_ate_falencia AS dias_ate_convolucao,
       data_encerramento_processo AS data_encerramento, dias_duracao_falencia, data_primeira_tutela,
       data_primeira_tutela <= data_deferimento_rj AS tutela_antes_processamento, qtd_habilitacoes, qtd_impugnacoes,
       dias_tramitacao_total AS dias_duracao_processo_total
FROM lifecycle_fact f
LEFT JOIN court_unit_dimension USING (sk_orgao_julgador)
JOIN case_dimension USING (numero_processo)
JOIN incident_link_counts USING (numero_processo)
