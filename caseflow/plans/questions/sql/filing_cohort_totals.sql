SELECT (3 - grouping(ano) - grouping(tribunal_sigla) - grouping(classe_codigo))::INTEGER AS nivel,
       ano, tribunal_sigla, classe_codigo, count(*) AS processos, sum(ind_deferido)::BIGINT AS deferidos,
       sum(ind_falencia)::BIGINT AS falencias, sum(ind_processo_encerrado)::BIGINT AS encerrados,
       round(10 * sum(days) / count(days)) / 10 AS media_dias_total
FROM (
    SELECT *, sk_tempo // 10000 AS ano, if(dias_tramitacao_total >= 0, dias_tramitacao_total, NULL) AS days
    FROM lifecycle_fact
)
GROUP BY ROLLUP (ano, tribunal_sigla, classe_codigo)
HAVING count(*) > 0
