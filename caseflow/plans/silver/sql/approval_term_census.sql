SELECT movimento_codigo, movimento_nome,
       lower(movimento_nome) LIKE '%homolog%' AS tem_homolog, lower(movimento_nome) LIKE '%plano%' AS tem_plano,
       count(*) AS movimentos, count(DISTINCT numero_processo) AS processos,
       count(*) FILTER (regra_aplicada = 'R12') AS marcados_r12
FROM classify_movements
WHERE tem_homolog OR tem_plano
GROUP BY ALL
