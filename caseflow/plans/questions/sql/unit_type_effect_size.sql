SELECT metrica, count(score) AS pares, round(500 * sum(score) / pares) / 1000 AS p_esp_mais_rapida,
       round(500 * abs(sum(score) - pares) / pares) / 1000 AS distancia_de_05
FROM (VALUES ('processamento'), ('duracao_total')) AS metrics(metrica)
LEFT JOIN unit_type_pairs USING (metrica)
GROUP BY metrica
