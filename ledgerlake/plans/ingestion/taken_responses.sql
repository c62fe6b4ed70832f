-- The responses that an ingestion run takes, each with its route.
SELECT response_id, source, processing_date, request_key,
       CASE WHEN accepted THEN 'bronze' ELSE 'dlq' END AS route,
       CASE WHEN doc IS NULL THEN 'INVALID_JSON'
            WHEN NOT accepted THEN 'INVALID_JSON_STRUCTURE' END AS reason_error,
       length(body) AS body_chars, body
FROM (
    SELECT * FROM @ticker_bodies
    UNION ALL
    SELECT * FROM @filing_bodies WHERE request_key IN (SELECT cik FROM watchlist)
    UNION ALL
    SELECT * FROM @fact_bodies WHERE request_key IN (SELECT cik FROM watchlist)
    UNION ALL
    SELECT * FROM @price_bodies AS p
    SEMI JOIN @ingest_ticker_directory AS s
        ON s.ticker = p.request_key AND s.processing_date = p.processing_date
)
