SELECT shared_court AS tribunal_origem, metrica, count(DISTINCT specialised) AS n_especializada,
       count(DISTINCT general) AS n_generica, count(*) AS pares,
       round(500 * sum(score) / pares) / 1000 AS p_esp_mais_rapida,
       50 * sum(score) <= 36 * pares OR 50 * sum(score) >= 64 * pares AS efeito_grande
FROM unit_type_pairs
WHERE shared_court IS NOT NULL
GROUP BY shared_court, metrica
