-- The winning captures in the shape of court_cases.
SELECT c.* EXCLUDE (qtd_assuntos, qtd_movimentos, escopo_lei_atual, regime_legal)
           REPLACE (c.orgao_julgador_codigo::BIGINT AS orgao_julgador_codigo),
       list_transform(json_extract(w.doc, '$.assuntos[*]'), lambda subject: {
           'codigo': try_cast(json_extract(subject, '$.codigo')::VARCHAR AS INTEGER),
           'nome': json_extract_string(subject, '$.nome')
       }) AS assuntos
FROM silver_cases c JOIN winning_captures w USING (numero_processo)
