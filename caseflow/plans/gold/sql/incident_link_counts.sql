SELECT numero_processo, raiz, origem,
       count(data_ajuizamento) FILTER (classe_codigo = 111) OVER link AS qtd_habilitacoes,
       count(data_ajuizamento) FILTER (classe_codigo = 114) OVER link AS qtd_impugnacoes,
       count(*) FILTER (classe_codigo = 129) OVER link AS qtd_rj_na_chave
FROM keyed_cases
WINDOW link AS (PARTITION BY raiz, origem)
