SELECT * FROM distinct_responses WHERE good
QUALIFY response_id = min(response_id) OVER (PARTITION BY run_id, page_no)
