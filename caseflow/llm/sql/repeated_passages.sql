WITH placed AS MATERIALIZED (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM document_words
), passages AS (
    SELECT doc_id, place,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
               AS passage
    FROM placed
    QUALIFY place + 19 <= n_words
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place
    FROM (SELECT * FROM passages QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM document_words LEFT JOIN kept USING (doc_id)
