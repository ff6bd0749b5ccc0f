SELECT regra_vencedora, hidden.id AS regra_encoberta, count(*) AS movimentos,
       count(DISTINCT numero_processo) AS processos
FROM (SELECT numero_processo, matches[1].id AS regra_vencedora, unnest(matches[2:]) AS hidden FROM rule_matches)
GROUP BY ALL
