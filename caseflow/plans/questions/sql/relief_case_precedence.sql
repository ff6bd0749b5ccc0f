SELECT count(DISTINCT t.numero_processo) AS total_tutelas_autonomas, count(r.numero_processo) AS vinculadas_a_rj,
       count(*) FILTER (t.data_ajuizamento <= r.data_ajuizamento) AS antecedentes
FROM keyed_cases t LEFT JOIN recovery_keys r USING (raiz, origem)
WHERE t.classe_codigo IN (12134, 12084)
