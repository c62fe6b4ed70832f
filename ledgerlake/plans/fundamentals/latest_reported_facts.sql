SELECT cik, fact_name, unit_name, period_start, period_end, arg_max(val, recency) AS val,
       arg_max(accn, recency) AS accn, max(filed) AS filed, count(DISTINCT accn) AS n_filings
FROM @reported_facts
GROUP BY ALL
