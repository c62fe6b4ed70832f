-- The flat facts with a company, filing and value, with real dates or nulls.
SELECT *, period_end - period_start AS n_days
FROM (
    SELECT * REPLACE (@real_day(period_start) AS period_start, @real_day(period_end) AS period_end,
                      @real_day(filed) AS filed)
    FROM fact_rows
    WHERE cik IS NOT NULL AND accn IS NOT NULL AND val IS NOT NULL
)
