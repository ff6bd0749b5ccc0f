SELECT numero_processo, doc_id, tribunal_origem, ingestion_timestamp, grau_jurisdicao, qtd_movimentos,
       qtd_descartadas, qtd_empates
FROM winning_captures
