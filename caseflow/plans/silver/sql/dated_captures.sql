SELECT c.*, d.data_ajuizamento
FROM typed_captures c
JOIN filing_date_parse d ON c.data_ajuizamento_raw IS NOT DISTINCT FROM d.data_ajuizamento_raw
