SELECT *, count(*) AS n_rows
FROM (
    SELECT 'daily_prices' AS source, processing_date, @price_error_reason AS error_reason
    FROM price_rows
    UNION ALL
    SELECT 'company_forms', processing_date, @filing_error_reason FROM filing_rows
    UNION ALL
    SELECT 'company_facts', processing_date, @fact_error_reason FROM fact_rows
)
GROUP BY ALL
