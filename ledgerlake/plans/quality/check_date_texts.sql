WITH texts AS (
    SELECT 'filing_date' AS column_name, filing_date AS date_text FROM filing_rows
    UNION ALL SELECT 'report_date', report_date FROM filing_rows
    UNION ALL SELECT 'period_start', period_start FROM fact_rows
    UNION ALL SELECT 'period_end', period_end FROM fact_rows
    UNION ALL SELECT 'filed', filed FROM fact_rows
)
SELECT column_name, date_text,
       CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'impossible'
            ELSE 'format' END AS problem,
       count(*) AS n_rows
FROM texts
WHERE date_text IS NOT NULL AND @real_day(date_text) IS NULL
GROUP BY ALL
