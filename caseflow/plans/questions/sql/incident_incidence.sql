SELECT count(*) AS total_rj, sum(qtd_habilitacoes)::BIGINT AS hab_via_contador,
       sum(qtd_impugnacoes)::BIGINT AS imp_via_contador, sum(direct)::BIGINT AS incidentes_via_filho,
       round(100 * sum(direct) / count(*)) / 100 AS media_incidentes_por_rj,
       quantile_disc(direct, 0.5) AS mediana_incidentes, quantile_disc(direct, 0.9) AS p90_incidentes,
       round(1000 * sum(sign(direct)) / count(*)) / 10 AS pct_rj_com_incidente, max(direct) AS max_incidentes
FROM recovery_keys JOIN incident_link_counts USING (numero_processo)
