SELECT DISTINCT processing_date, fact_name
FROM @document_observations
WHERE unit_name = 'USD' AND period_start IS NOT NULL
