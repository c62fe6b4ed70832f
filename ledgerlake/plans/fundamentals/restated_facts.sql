SELECT cik, fact_name, unit_name, period_start, period_end,
       arg_min(accn, recency) AS first_accn, arg_max(accn, recency) AS last_accn,
       arg_min(val, recency) AS first_val, arg_max(val, recency) AS last_val,
       (max(filed) - min(filed))::INT AS days_between,
       (last_val - first_val)::DOUBLE / nullif(abs(first_val), 0)::DOUBLE AS relative_change
FROM @filing_reports
GROUP BY cik, fact_name, unit_name, period_start, period_end
HAVING first_val <> last_val
