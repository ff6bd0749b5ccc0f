SELECT numero_processo, data_deferimento_rj, fonte_deferimento, cenario_desfecho, evento_fim, data_fim_stay,
       dias_stay_period, count(*) AS movimentos_recebidos
FROM lifecycle_fact JOIN case_movements USING (numero_processo)
GROUP BY ALL
