SELECT * FROM case_mart WHERE classe_codigo = 128 AND escopo_lei_atual
