SELECT numero_processo,
       coalesce(marco_proc_r9, marco_proc_estrito, marco_proc_proxy) AS data_deferimento_rj,
       CASE WHEN marco_proc_r9 IS NOT NULL THEN 'r9_despacho_textual'
            WHEN marco_proc_estrito IS NOT NULL THEN 'tpu12444_deferimento'
            WHEN marco_proc_proxy IS NOT NULL THEN 'proxy11010_expediente' END AS fonte_deferimento,
       (data_deferimento_rj IS NOT NULL)::INTEGER AS ind_deferido,
       (data_deferimento_rj - data_ajuizamento)::INTEGER AS dias_ate_deferimento_rj
FROM court_cases
LEFT JOIN first_milestones USING (numero_processo)
LEFT JOIN first_order_in_window USING (numero_processo)
