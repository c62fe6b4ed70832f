SELECT *, (filed, accn, processing_date, val) AS recency
FROM @typed_facts
WHERE period_end IS NOT NULL AND filed IS NOT NULL
