WITH bodies AS @entity_bodies,
refined AS (
    SELECT 'daily_prices' AS source, processing_date, error_reason FROM @refine_prices
    UNION ALL
    SELECT 'company_forms', processing_date, error_reason FROM @refine_filings
    UNION ALL
    SELECT 'company_facts', processing_date, error_reason FROM @refine_facts
)
SELECT d.processing_date, s.source,
       (SELECT count(*) FROM bodies b
        WHERE accepted AND b.source = s.source AND b.processing_date = d.processing_date)
           AS n_documents,
       (SELECT count(*) - count(error_reason) FROM refined r
        WHERE r.source = s.source AND r.processing_date = d.processing_date) AS silver_rows,
       (SELECT count(error_reason) FROM refined r
        WHERE r.source = s.source AND r.processing_date = d.processing_date) AS dead_letter_rows
FROM (SELECT DISTINCT processing_date FROM bodies) AS d,
     (VALUES ('daily_prices'), ('company_forms'), ('company_facts')) AS s(source)
