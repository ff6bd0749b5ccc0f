SELECT strftime(data, '%Y%m%d')::INTEGER AS sk_tempo, data, year(data)::INTEGER AS ano,
       quarter(data)::INTEGER AS trimestre, month(data)::INTEGER AS mes, day(data)::INTEGER AS dia,
       strftime(data, '%Y-%m') AS ano_mes, CASE WHEN month(data) <= 6 THEN 1 ELSE 2 END AS semestre,
       (SELECT count(*) FROM court_cases WHERE data_ajuizamento = data) AS qtd_ajuizamentos
FROM (SELECT unnest(generate_series(DATE '1995-01-01', DATE '2027-12-31', INTERVAL 1 DAY))::DATE AS data)
