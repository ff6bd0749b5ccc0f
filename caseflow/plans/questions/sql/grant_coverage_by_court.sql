SELECT tribunal_origem, count(*) AS total_rj,
       count(*) FILTER (fonte_deferimento = 'r9_despacho_textual') AS via_texto,
       count(*) FILTER (fonte_deferimento = 'tpu12444_deferimento') AS via_codigo,
       count(*) FILTER (fonte_deferimento = 'proxy11010_expediente') AS via_proxy,
       count(*) FILTER (fonte_deferimento IS NULL) AS sem_marco,
       round(1000 * count(fonte_deferimento) / count(*)) / 10 AS pct_cobertura,
       quantile_disc(dias_distribuicao_processamento, 0.5) FILTER (dias_distribuicao_processamento >= 0) AS mediana_dias
FROM recoveries
GROUP BY ALL
