-- The latest dollar value per company, concept and period of time.
SELECT cik, fact_name, period_start, period_end, n_days, arg_max(val, recency) AS val
FROM @reported_facts
WHERE unit_name = 'USD' AND period_start IS NOT NULL
GROUP BY ALL
