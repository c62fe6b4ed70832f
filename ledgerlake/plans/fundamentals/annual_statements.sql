SELECT cik, period_end,
       arg_max(val, recency) FILTER (is_year AND fact_name = 'Revenues') AS revenue,
       arg_max(val, recency) FILTER (is_year AND fact_name = 'CostOfRevenue') AS cost,
       arg_max(val, recency) FILTER (is_year AND fact_name = 'NetIncomeLoss') AS net_income,
       arg_max(val, recency) FILTER (is_balance AND fact_name = 'Assets') AS assets,
       arg_max(val, recency) FILTER (is_balance AND fact_name = 'Liabilities') AS liabilities,
       arg_max(val, recency) FILTER (is_balance AND fact_name = 'StockholdersEquity') AS equity
FROM (
    SELECT *, n_days BETWEEN 350 AND 380 AS is_year, period_start IS NULL AS is_balance
    FROM @reported_facts
    WHERE unit_name = 'USD'
)
GROUP BY ALL
