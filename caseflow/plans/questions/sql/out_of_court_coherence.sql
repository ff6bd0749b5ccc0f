SELECT count(*) AS total_re, count(coalesce(data_homologacao_plano, data_decretao_falencia)) AS com_fim_stay
FROM out_of_court_recoveries
