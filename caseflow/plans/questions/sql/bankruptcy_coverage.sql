SELECT count(*) AS total_falencias, count(data_decretao_falencia) AS com_decretacao,
       count(*) FILTER (dias_duracao_falencia >= 0) AS com_duracao_medida
FROM case_mart
WHERE classe_codigo = 108
