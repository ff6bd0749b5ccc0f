SELECT * EXCLUDE (matches), matches[1].category AS categoria_evento, matches[1].id AS regra_aplicada,
       matches[-1].id AS ultima_regra, len(matches)::INTEGER AS qtd_regras
FROM rule_matches
