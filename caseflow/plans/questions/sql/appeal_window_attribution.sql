SELECT (SELECT count(*) FROM recoveries) AS total_rj,
       (SELECT count(data_processamento_efetivo) FROM recoveries) AS rj_com_processamento,
       (SELECT count(*) FROM recoveries WHERE data_processamento_efetivo IS NULL) AS rj_sem_processamento,
       count(DISTINCT a.numero_processo) AS total_agravos_202,
       count(r.numero_processo) AS agravos_vinculados_a_rj,
       count(*) FILTER (a.data_ajuizamento BETWEEN r.data_ajuizamento AND data_processamento_efetivo + 90)
           AS janela_a_agravos,
       count(*) FILTER (data_processamento_efetivo IS NULL AND a.data_ajuizamento > r.data_ajuizamento)
           AS janela_b_agravos
FROM keyed_cases a LEFT JOIN recoveries r USING (raiz, origem)
WHERE a.classe_codigo = 202
