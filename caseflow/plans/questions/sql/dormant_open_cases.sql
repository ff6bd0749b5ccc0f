SELECT tribunal_origem, count(*) AS ativos, count(*) FILTER (last_move IS NULL) AS sem_movimento_datado,
       count(*) FILTER (idle > 730) AS parados, round(1000 * parados / ativos) / 10 AS pct_parados,
       quantile_disc(idle, 0.5) AS mediana_dias_parado
FROM (
    SELECT c.tribunal_origem, max(data_movimento) AS last_move,
           (DATE '2026-09-01' - greatest(last_move, data_ajuizamento))::INTEGER AS idle
    FROM court_cases c
    JOIN case_outcomes o ON o.numero_processo = c.numero_processo
    LEFT JOIN movement_fact m ON m.numero_processo = c.numero_processo AND data_movimento <= DATE '2026-09-01'
    WHERE cenario_desfecho = 'ativo' AND data_ajuizamento <= DATE '2026-09-01'
    GROUP BY c.numero_processo, c.tribunal_origem, data_ajuizamento
)
GROUP BY tribunal_origem
