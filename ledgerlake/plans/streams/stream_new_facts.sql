SELECT DISTINCT cik, fact_name, unit_name, period_start, period_end, val, accn, form, filed
FROM @refine_facts
WHERE error_reason IS NULL
