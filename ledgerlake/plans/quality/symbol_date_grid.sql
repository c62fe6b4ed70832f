WITH present AS (
    SELECT processing_date, symbol, trade_date,
           max(close_price) FILTER (close_price > 0 AND isfinite(close_price)) AS close_price
    FROM price_rows
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    GROUP BY ALL
)
SELECT processing_date, symbol, trade_date, close_price,
       arg_max(close_price, trade_date) OVER (PARTITION BY processing_date, symbol
                                              ORDER BY trade_date) AS last_close
FROM (SELECT DISTINCT processing_date, symbol FROM present)
JOIN (SELECT DISTINCT processing_date, trade_date FROM present) USING (processing_date)
LEFT JOIN present USING (processing_date, symbol, trade_date)
