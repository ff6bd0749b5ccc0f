SELECT metrica, valor, esperado, fonte_esperado,
       round(valor::DECIMAL(18, 6) - esperado::DECIMAL(18, 6), 2)::DOUBLE AS desvio
FROM (
    SELECT 'rj_classe_129_escopo_atual' AS metrica, count(*)::DOUBLE AS valor FROM recoveries
    UNION ALL SELECT 'mediana_dias_processamento', quantile_disc(dias_distribuicao_processamento, 0.5) FROM recoveries
    UNION ALL SELECT 'rj_com_marco_processamento', count(data_processamento_efetivo) FROM recoveries
    UNION ALL SELECT 'rj_convolucoes', count(data_decretao_falencia) FROM recoveries
    UNION ALL SELECT 'rj_com_tutela', count(data_primeira_tutela) FROM recoveries
    UNION ALL SELECT 'homologacoes_plano_rj', count(data_homologacao_plano) FROM recoveries
    UNION ALL SELECT 'taxa_convolucao_rj_pct', round(10000 * count(data_decretao_falencia) / nullif(count(*), 0)) / 100
              FROM recoveries
    UNION ALL SELECT 'falencias_classe_108', count(*) FROM case_mart WHERE classe_codigo = 108
    UNION ALL SELECT 're_classe_128_escopo_atual', count(*) FROM out_of_court_recoveries
    UNION ALL SELECT 're_encerradas_tpu22', count(data_encerramento) FROM out_of_court_recoveries
)
LEFT JOIN qa_baselines USING (metrica)
