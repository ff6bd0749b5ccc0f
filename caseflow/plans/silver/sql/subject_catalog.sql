SELECT assunto_codigo, assunto_nome, count(DISTINCT numero_processo) AS qtd_processos
FROM case_subject_bridge
GROUP BY ALL
