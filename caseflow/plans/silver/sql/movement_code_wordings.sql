SELECT movimento_codigo, movimento_nome, count(*) AS movimentos
FROM case_movements
WHERE movimento_codigo IS NOT NULL AND movimento_nome IS NOT NULL
GROUP BY ALL
