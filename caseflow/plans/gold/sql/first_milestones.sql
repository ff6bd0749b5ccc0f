SELECT numero_processo,
       min(data_movimento) FILTER (categoria_evento = 'processamento_rj') AS marco_proc_r9,
       min(data_movimento) FILTER (categoria_evento = 'deferimento_estrito') AS marco_proc_estrito,
       min(data_movimento) FILTER (categoria_evento = 'homologacao_plano') AS marco_homologacao,
       min(data_movimento) FILTER (categoria_evento = 'decretao_falencia') AS marco_falencia,
       min(data_movimento) FILTER (categoria_evento = 'extincao') AS marco_extincao,
       min(data_movimento) FILTER (categoria_evento = 'encerramento') AS marco_encerramento,
       min(data_movimento) FILTER (categoria_evento = 'tutela_urgencia') AS marco_tutela
FROM dated_milestones
GROUP BY ALL
