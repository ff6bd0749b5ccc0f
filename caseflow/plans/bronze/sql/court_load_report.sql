SELECT court AS tribunal_origem,
       court IN (SELECT upper(tribunal) FROM court_registry) AS registered,
       (SELECT count(DISTINCT run_id) FROM distinct_responses r WHERE r.tribunal_origem = court) AS runs,
       (SELECT count(*) FROM distinct_responses r WHERE r.tribunal_origem = court) AS responses,
       (SELECT count(*) FROM distinct_responses r WHERE r.tribunal_origem = court AND NOT good) AS failed_responses,
       (SELECT count(*) FROM accepted_pages p WHERE p.tribunal_origem = court) AS pages,
       (SELECT count(*) FROM accepted_pages p JOIN response_hits USING (response_id)
        WHERE p.tribunal_origem = court) AS documents,
       (SELECT count(*) FROM unfinished_runs u WHERE u.tribunal_origem = court) AS unfinished_runs
FROM (SELECT upper(tribunal) AS court FROM court_registry UNION SELECT upper(tribunal) FROM search_pages)
