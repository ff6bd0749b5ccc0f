WITH rulings AS (
    SELECT numero_processo, strip_accents(lower(movimento_nome || ' ' || complementos_txt)) AS wording,
           CASE WHEN regexp_matches(wording, '\bnao[\s-]+(\w+\s+)?(conced|concess|def[ei]r)') THEN 1
                WHEN regexp_matches(wording, '\b(indef[ei]r|(de)?neg(ad|ou|[oa]\b))') THEN 1
                WHEN regexp_matches(wording, '\b(conced|concess|def[ei]r)') THEN 2
                ELSE 0 END AS strength
    FROM movement_fact
    WHERE regexp_matches(strip_accents(lower(movimento_nome)), '\b(tutela|tutelas|liminar|liminares)\b')
), routes AS (
    SELECT numero_processo, 'na recuperacao' AS via FROM recovery_keys
    UNION ALL
    SELECT numero_processo, if(EXISTS (
        FROM recovery_keys r WHERE r.raiz = c.raiz AND r.origem = c.origem AND r.data_ajuizamento >= c.data_ajuizamento
    ), 'processo antecedente', 'processo autonomo')
    FROM keyed_cases c
    WHERE classe_codigo IN (12134, 12084)
)
SELECT via, count(*) AS processos, count(strongest) AS com_decisao, count(*) FILTER (strongest = 2) AS concedidas,
       count(*) FILTER (strongest = 1) AS negadas,
       round(1000 * concedidas / nullif(concedidas + negadas, 0)) / 10 AS taxa_concessao_pct
FROM routes
LEFT JOIN (SELECT numero_processo, max(strength) AS strongest FROM rulings GROUP BY ALL) USING (numero_processo)
GROUP BY via
