WITH companies AS (
    SELECT cik, max(processing_date) AS last_seen,
           last_day(max(report_date) FILTER (form IN ('10-K', '10-Q')) - 15 + INTERVAL 3 MONTH)
               AS period_end,
           max(report_date) FILTER (form = '10-K') AS last_year_end
    FROM @typed_filings
    GROUP BY cik
), owed AS (
    SELECT *, coalesce(period_end - last_year_end BETWEEN 350 AND 380, false) AS is_annual
    FROM companies
)
SELECT cik, if(is_annual, '10-K', '10-Q') AS form, period_end,
       period_end + if(is_annual, 90, 45) AS due_date, last_seen,
       (last_seen - due_date)::INT AS days_overdue
FROM owed
WHERE last_seen > due_date
