WITH figures AS @period_figures,
candidates AS (
    SELECT cik, fact_name, period_end AS quarter_end, 'reported' AS origin, val, period_start,
           NULL::DATE AS earlier_end
    FROM figures
    WHERE n_days BETWEEN 80 AND 100
    UNION ALL
    SELECT cik, fact_name, a.period_end, 'derived', a.val - b.val, period_start, b.period_end
    FROM figures a JOIN figures b USING (cik, fact_name, period_start)
    WHERE a.period_end - b.period_end BETWEEN 80 AND 100
)
SELECT cik, fact_name, quarter_end, origin, val
FROM candidates
QUALIFY row_number() OVER (PARTITION BY cik, fact_name, quarter_end
                           ORDER BY origin DESC, period_start DESC, earlier_end DESC) = 1
