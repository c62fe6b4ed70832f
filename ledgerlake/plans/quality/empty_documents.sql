SELECT source, processing_date, request_key, response_id
FROM (
    SELECT * FROM @price_bodies ANTI JOIN @document_bars USING (response_id)
    UNION ALL
    SELECT * FROM @fact_bodies ANTI JOIN @document_observations USING (response_id)
    UNION ALL
    SELECT * FROM @filing_bodies ANTI JOIN @document_filings USING (response_id)
)
WHERE accepted
