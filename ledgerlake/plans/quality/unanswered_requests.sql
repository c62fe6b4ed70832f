WITH bodies AS (SELECT * FROM @filing_bodies UNION ALL SELECT * FROM @fact_bodies)
SELECT source, processing_date, request_key, count(response_id) AS n_attempts,
       max(fetched_at) AS last_attempt_at
FROM (VALUES ('company_forms'), ('company_facts')) AS sources(source)
CROSS JOIN (SELECT DISTINCT processing_date FROM bodies)
CROSS JOIN (SELECT DISTINCT cik AS request_key FROM watchlist WHERE cik IS NOT NULL)
LEFT JOIN bodies USING (source, processing_date, request_key)
GROUP BY ALL
HAVING count(*) FILTER (accepted) = 0
