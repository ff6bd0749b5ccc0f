SELECT m.tribunal_origem, precisao_data,
       count(*) AS movimentos,
       (sum(qtd_ocorrencias) - count(*))::BIGINT AS repeticoes,
       count(*) FILTER (movimento_codigo IS NULL) AS qtd_sem_codigo,
       count(*) FILTER (data_movimento IS NULL) AS qtd_sem_data,
       count(*) FILTER (c.numero_processo IS NULL) AS qtd_sem_processo,
       count(*) FILTER (data_movimento < data_ajuizamento) AS qtd_antes_do_ajuizamento
FROM movement_fact m LEFT JOIN court_cases c ON c.numero_processo = m.numero_processo
GROUP BY ALL
