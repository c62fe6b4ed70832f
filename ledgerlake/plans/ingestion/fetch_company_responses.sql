SELECT source, response_id, processing_date, request_key, body
FROM @entity_bodies AS r
WHERE body IS NOT NULL AND if(
    source = 'daily_prices',
    EXISTS (FROM @directory_listings AS l
            WHERE l.cik = '0027400913' AND l.ticker = r.request_key
              AND l.processing_date = r.processing_date),
    request_key = '0027400913')
