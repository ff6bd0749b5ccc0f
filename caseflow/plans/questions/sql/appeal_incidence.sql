SELECT deferida, count(*) AS total_rj, count(*) FILTER (appeals > 0) AS com_agravo,
       round(1000 * com_agravo / total_rj) / 10 AS pct_com_agravo, sum(appeals)::BIGINT AS agravos
FROM (
    SELECT data_processamento_efetivo IS NOT NULL AS deferida,
           (SELECT count(*) FROM keyed_cases a
            WHERE a.classe_codigo = 202 AND a.raiz = r.raiz AND a.origem = r.origem) AS appeals
    FROM recoveries r
)
GROUP BY deferida
