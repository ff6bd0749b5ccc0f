SELECT piso, teto, count(days) AS com_marco, count(days) FILTER (recorded IS NULL) AS via_proxy,
       round(10 * sum(days) FILTER (days >= 0) / count(*) FILTER (days >= 0)) / 10 AS media_dias,
       quantile_disc(days, 0.5) FILTER (days >= 0) AS mediana_dias
FROM (
    SELECT piso, teto, coalesce(marco_proc_r9, marco_proc_estrito) AS recorded,
           (coalesce(marco_proc_r9, marco_proc_estrito, (
               SELECT min(data_movimento) FROM movement_fact m
               WHERE m.numero_processo = r.numero_processo AND movimento_codigo = 11010
                 AND data_movimento - data_ajuizamento BETWEEN piso AND teto
           )) - data_ajuizamento)::INTEGER AS days
    FROM (SELECT piso, unnest([90, 180, 365]) AS teto FROM (SELECT unnest([7, 15, 30]) AS piso))
    LEFT JOIN recoveries r ON true
    LEFT JOIN first_milestones f ON f.numero_processo = r.numero_processo
)
GROUP BY ALL
