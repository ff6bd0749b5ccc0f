WITH counted AS (
    SELECT r.*,
           if(row_number() OVER (PARTITION BY tribunal_origem, orgao_julgador_codigo, k.raiz, k.origem) = 1, direct, 0)
               AS first_seen
    FROM recoveries r JOIN recovery_keys k USING (numero_processo)
)
SELECT tribunal_origem, orgao_julgador_codigo, count(*) AS qtd_rj,
       count(*) FILTER (cenario_desfecho = 'ativo') AS rj_ativas, sum(first_seen)::BIGINT AS incidentes,
       round(100 * incidentes / count(*)) / 100 AS incidentes_por_rj,
       count(dias_distribuicao_processamento) AS com_proc,
       quantile_disc(dias_distribuicao_processamento, 0.5) AS mediana_proc,
       count(dias_duracao_processo_total) AS com_desfecho,
       quantile_disc(dias_duracao_processo_total, 0.5) AS mediana_duracao_total
FROM counted
GROUP BY tribunal_origem, orgao_julgador_codigo
