SELECT cik, accn, period_end,
       arg_max(val, (processing_date, val)) FILTER (fact_name = 'Assets') AS assets,
       arg_max(val, (processing_date, val)) FILTER (fact_name = 'Liabilities') AS liabilities,
       arg_max(val, (processing_date, val)) FILTER (fact_name = 'StockholdersEquity') AS equity,
       assets - liabilities - equity AS gap
FROM @typed_facts
WHERE unit_name = 'USD' AND period_end IS NOT NULL
GROUP BY cik, accn, period_end
HAVING gap <> 0
