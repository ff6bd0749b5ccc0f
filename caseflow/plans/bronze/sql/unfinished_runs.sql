SELECT DISTINCT run_id, tribunal_origem
FROM distinct_responses
WHERE run_id NOT IN (SELECT run_id FROM accepted_pages WHERE len(hit_list) = 0)
