WITH refusals AS (
    SELECT numero_processo, min(data_movimento) AS refused
    FROM movement_fact JOIN court_cases USING (numero_processo)
    WHERE data_movimento >= data_ajuizamento AND (movimento_codigo = 456 OR regexp_matches(
        lower(movimento_nome), '(?s)indef.*(processamento|inicial|recupera)|(processamento|inicial).*indef'
    ))
    GROUP BY ALL
), aimed AS (
    SELECT a.numero_processo, a.data_ajuizamento AS filed, r.numero_processo AS recovery,
           r.data_processamento_efetivo AS granted,
           CASE WHEN r.fonte_deferimento <> 'proxy11010_expediente' THEN granted END AS grant_recorded,
           CASE WHEN recovery IS NULL THEN 'sem_vinculo'
                WHEN filed BETWEEN refused AND refused + 90 AND coalesce(grant_recorded > filed, true)
                    THEN 'indeferimento'
                WHEN filed > granted + 90 THEN 'outra_decisao'
                WHEN filed >= granted THEN 'deferimento'
                ELSE 'sem_decisao' END AS decisao
    FROM keyed_cases a
    LEFT JOIN recoveries r ON r.raiz = a.raiz AND r.origem = a.origem AND r.data_ajuizamento <= a.data_ajuizamento
    LEFT JOIN refusals ON refusals.numero_processo = r.numero_processo
    WHERE a.classe_codigo = 202
    QUALIFY 1 = row_number() OVER (PARTITION BY a.numero_processo ORDER BY r.data_ajuizamento DESC, r.numero_processo)
), judgments AS (
    SELECT numero_processo, movimento_codigo <> 239 AS recorded
    FROM (
        SELECT numero_processo, movimento_codigo, data_movimento FROM movement_fact
        UNION ALL
        SELECT numero_processo, movimento_codigo,
               try_cast(regexp_extract(data_hora_raw, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE)
        FROM appeal_rulings
    )
    WHERE movimento_codigo IN (237, 238, 239)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY numero_processo ORDER BY data_movimento DESC NULLS LAST, movimento_codigo
    )
), verdicts AS (
    SELECT decisao, recorded,
           CASE WHEN recorded IS NOT NULL OR appeal.evento_fim IS NULL OR appeal.evento_fim < filed THEN NULL
                WHEN decisao = 'deferimento'
                    THEN coalesce(below.data_extincao BETWEEN filed AND appeal.evento_fim + 90, false)
                WHEN decisao = 'indeferimento' THEN coalesce(grant_recorded <= appeal.evento_fim + 90, false)
           END AS inferred
    FROM aimed
    LEFT JOIN judgments USING (numero_processo)
    JOIN case_outcomes appeal USING (numero_processo)
    LEFT JOIN case_outcomes below ON below.numero_processo = aimed.recovery
)
SELECT decisao, count(*) AS agravos, count(recorded) AS julgados, count(*) FILTER (recorded) AS reformados,
       round(1000 * reformados / nullif(julgados, 0)) / 10 AS taxa_reforma_pct,
       count(inferred) AS inferidos, count(*) FILTER (inferred) AS reformados_inferidos,
       round(1000 * reformados_inferidos / nullif(inferidos, 0)) / 10 AS taxa_inferida_pct
FROM verdicts
GROUP BY decisao
