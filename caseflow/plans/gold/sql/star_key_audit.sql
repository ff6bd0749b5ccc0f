SELECT d.tribunal_sigla, count(*) AS processos,
       count(*) FILTER (sk_classe IS NULL) AS sem_classe,
       count(*) FILTER (sk_orgao_julgador IS NULL) AS sem_orgao,
       count(*) FILTER (sk_tempo_ajuizamento IS NULL) AS sem_tempo,
       count(*) FILTER (d.classe_codigo IN (SELECT classe_codigo FROM class_dimension GROUP BY 1 HAVING count(*) > 1))
           AS classe_ambigua,
       count(*) FILTER (c.orgao_julgador_nome <> u.orgao_julgador_nome) AS grafia_divergente
FROM case_dimension d
JOIN court_cases c USING (numero_processo)
LEFT JOIN court_unit_dimension u USING (sk_orgao_julgador)
GROUP BY d.tribunal_sigla
