SELECT w.tribunal_origem, count(*) AS processos, count(*) FILTER (qtd_descartadas > 0) AS recapturados,
       count(*) FILTER (levels > 1) AS graus_divergentes, count(*) FILTER (classes > 1) AS classes_divergentes,
       count(*) FILTER (most_movements > w.qtd_movimentos) AS historico_encurtado
FROM winning_captures w
JOIN (
    SELECT numero_processo, count(DISTINCT grau_jurisdicao) AS levels, count(DISTINCT classe_codigo) AS classes,
           max(qtd_movimentos) AS most_movements
    FROM typed_captures
    GROUP BY numero_processo
) USING (numero_processo)
GROUP BY ALL
