WITH reports AS (
    SELECT DISTINCT cik, accession_number, form, filing_date, report_date,
           (filing_date - report_date)::INT AS delay
    FROM @typed_filings
    WHERE form IN ('10-K', '10-Q') AND delay >= 0
)
SELECT form, date_trunc('quarter', report_date)::DATE AS report_quarter, count(*) AS n_reports,
       count(*) FILTER (delay > CASE form WHEN '10-K' THEN 90 ELSE 45 END) AS n_late,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_days,
       max(delay) AS max_days
FROM reports
GROUP BY ALL
