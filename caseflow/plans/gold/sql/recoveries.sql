SELECT m.*, c.tribunal_origem, c.orgao_julgador_codigo, c.raiz, c.origem
FROM case_mart m JOIN keyed_cases c USING (numero_processo)
WHERE m.classe_codigo = 129 AND escopo_lei_atual
