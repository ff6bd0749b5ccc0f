-- Each response once, with its hit list if it is good and null otherwise.
SELECT * EXCLUDE (page), upper(tribunal) AS tribunal_origem, page IS NOT NULL AS good,
       json_extract(page, '$.hits.hits[*]') AS hit_list
FROM (
    SELECT DISTINCT * EXCLUDE (body),
           CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS page
    FROM search_pages
)
