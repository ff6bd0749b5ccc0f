SELECT categoria_evento AS categoria_atual,
       CASE WHEN classe_codigo_mov IN (128, 129) AND (
                     name LIKE '%homolog%plano%' OR name LIKE '%plano%homologado%'
                     OR details LIKE '%homolog%plano%' OR details LIKE '%plano%homologado%') THEN 'homologacao_plano'
            WHEN movimento_codigo = 202 THEN 'decretao_falencia'
            WHEN movimento_codigo IN (22, 456) THEN 'extincao'
            WHEN regexp_matches(name, 'encerra|arquivamento') THEN 'encerramento'
            WHEN classe_codigo_mov = 129 AND name LIKE '%processamento%' THEN 'processamento_rj'
            WHEN movimento_codigo = 12444 THEN 'deferimento_estrito'
            WHEN regexp_matches(name, 'tutela|liminar') THEN 'tutela_urgencia'
            WHEN regexp_matches(name, 'indefere|nao conced') THEN 'tutela_indeferida'
            WHEN name LIKE '%conced%' OR details LIKE '%concedida%' THEN 'tutela_deferida' END AS categoria_revisada,
       count(*) AS movimentos,
       count(DISTINCT numero_processo) AS processos
FROM (
    SELECT *,
           regexp_replace(translate(lower(movimento_nome), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc'),
                          '[\x{0300}-\x{036F}]', '', 'g') AS name,
           regexp_replace(translate(lower(complementos_txt), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc'),
                          '[\x{0300}-\x{036F}]', '', 'g') AS details
    FROM classify_movements
)
GROUP BY ALL
