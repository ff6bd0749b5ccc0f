WITH gaps AS (
    SELECT run_id, min(page_no)::INTEGER AS next_page
    FROM (SELECT run_id, unnest(range(1, greatest(max(page_no), 0) + 2)) AS page_no FROM search_pages GROUP BY run_id)
    ANTI JOIN accepted_pages USING (run_id, page_no)
    GROUP BY run_id
), latest AS (
    SELECT * FROM distinct_responses QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id)
)
SELECT g.run_id, l.tribunal_origem, next_page,
       (SELECT count(*) FROM distinct_responses r WHERE r.run_id = g.run_id AND r.page_no = next_page) AS attempts,
       CASE WHEN json_type(p.hit_list[-1], '$.sort[0]') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract(p.hit_list[-1], '$.sort[0]') AS BIGINT) END AS cursor_ms,
       json_extract_string(p.hit_list[-1], '$.sort[1]') AS cursor_id,
       l.http_status AS last_status
FROM gaps g
JOIN latest l ON l.run_id = g.run_id
LEFT JOIN accepted_pages p ON p.run_id = g.run_id AND p.page_no = next_page - 1 AND next_page > 1
WHERE g.run_id IN (SELECT run_id FROM unfinished_runs)
