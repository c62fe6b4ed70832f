-- Every bar of every well-shaped price response.
WITH members AS (
    SELECT response_id, fetched_at, processing_date,
           json_extract_string(doc, '$."Meta Data"."2. Symbol"') AS symbol,
           unnest(json_keys(doc, '$."Time Series (Daily)"')) AS day_text,
           unnest(json_extract(doc, '$."Time Series (Daily)".*')) AS bar
    FROM @price_bodies
    WHERE accepted
)
SELECT response_id, fetched_at, processing_date, symbol,
       @real_day(day_text) AS trade_date,
       TRY_CAST(json_extract_string(bar, '$."1. open"') AS DOUBLE) AS open_price,
       TRY_CAST(json_extract_string(bar, '$."2. high"') AS DOUBLE) AS high_price,
       TRY_CAST(json_extract_string(bar, '$."3. low"') AS DOUBLE) AS low_price,
       TRY_CAST(json_extract_string(bar, '$."4. close"') AS DOUBLE) AS close_price,
       TRY_CAST(regexp_extract(json_extract_string(bar, '$."5. volume"'), '^\s*[-+]?\d+\s*$')
                AS BIGINT) AS volume,
       @price_error_reason AS error_reason
FROM members
