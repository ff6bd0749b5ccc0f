SELECT categoria_evento, regra_aplicada, count(*) AS n FROM dated_milestones GROUP BY ALL
