WITH figures AS (
    SELECT * FROM @period_figures WHERE fact_name IN ('Revenues', 'NetIncomeLoss')
), candidates AS (
    SELECT cik, fact_name, period_end, val AS trailing_val, true AS is_annual
    FROM figures
    WHERE n_days BETWEEN 350 AND 380
    UNION ALL
    SELECT cik, fact_name, f.period_end, f.val + a.val - p.val, false
    FROM figures f JOIN figures a USING (cik, fact_name) JOIN figures p USING (cik, fact_name)
    WHERE f.n_days < 350 AND a.n_days BETWEEN 350 AND 380 AND a.period_end = f.period_start - 1
      AND p.period_start = a.period_start AND f.period_end - p.period_end BETWEEN 350 AND 380
)
SELECT cik, fact_name, period_end, arg_max(trailing_val, (is_annual, trailing_val)) AS trailing_val
FROM candidates
GROUP BY ALL
