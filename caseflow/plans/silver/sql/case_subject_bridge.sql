SELECT DISTINCT numero_processo, subject.codigo AS assunto_codigo, subject.nome AS assunto_nome
FROM court_cases
LEFT JOIN (SELECT numero_processo, unnest(assuntos) AS subject FROM court_cases) USING (numero_processo)
