SELECT text AS data_ajuizamento_raw,
       coalesce(iso, digits14, digits8)::DATE AS data_ajuizamento,
       CASE WHEN text IS NULL THEN 'missing'
            WHEN iso IS NOT NULL THEN 'iso'
            WHEN digits14 IS NOT NULL THEN 'digits14'
            WHEN digits8 IS NOT NULL THEN 'digits8'
            ELSE 'failed' END AS date_form,
       qtd_capturas
FROM (
    SELECT data_ajuizamento_raw AS text, count(*) AS qtd_capturas,
           try_strptime(regexp_extract(text, '^\d{4}-\d{2}-\d{2}'), '%Y-%m-%d') AS iso,
           try_strptime(regexp_extract(text, '^\d{14}'), '%Y%m%d%H%M%S') AS digits14,
           try_strptime(regexp_extract(text, '^\d{8}'), '%Y%m%d') AS digits8
    FROM typed_captures
    GROUP BY data_ajuizamento_raw
)
