SELECT numero_processo, tribunal_origem, grau_jurisdicao, classe_codigo, classe_nome, sistema_processual,
       formato_processo, data_ajuizamento, orgao_julgador_codigo, orgao_julgador_nome, municipio_ibge_codigo,
       qtd_assuntos, qtd_movimentos,
       data_ajuizamento >= DATE '2005-06-09' AS escopo_lei_atual,
       CASE WHEN escopo_lei_atual THEN 'Lei 11.101/2005' ELSE 'Lei 7.661/1945 (legado)' END AS regime_legal
FROM winning_captures
