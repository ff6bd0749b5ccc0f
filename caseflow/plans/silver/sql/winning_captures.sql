SELECT *,
       count(*) OVER (PARTITION BY numero_processo) - 1 AS qtd_descartadas,
       count(*) OVER (PARTITION BY numero_processo, ingestion_timestamp) - 1 AS qtd_empates
FROM dated_captures
QUALIFY 1 = row_number() OVER (
    PARTITION BY numero_processo
    ORDER BY ingestion_timestamp DESC NULLS LAST, grau_jurisdicao DESC NULLS LAST, doc_id DESC NULLS LAST,
             doc DESC, tribunal_origem DESC NULLS LAST
)
