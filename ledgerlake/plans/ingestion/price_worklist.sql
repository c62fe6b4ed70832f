SELECT w.processing_date, ticker, count(response_id) AS n_attempts,
       count(*) FILTER (accepted) > 0 AS is_answered
FROM (SELECT DISTINCT processing_date, ticker FROM @ingest_ticker_directory) AS w
LEFT JOIN @price_bodies AS p ON p.request_key = ticker AND p.processing_date = w.processing_date
WHERE ticker IS NOT NULL
GROUP BY ALL
