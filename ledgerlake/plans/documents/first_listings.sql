WITH latest_pages AS (
    SELECT response_id FROM @ticker_bodies
    WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY processing_date, request_key
                               ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT processing_date,
       row_number() OVER (PARTITION BY processing_date ORDER BY request_key, position) AS place,
       cik, ticker
FROM @directory_listings JOIN latest_pages USING (response_id)
QUALIFY place <= 50
