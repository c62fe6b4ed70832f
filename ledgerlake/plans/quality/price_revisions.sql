WITH deliveries AS (
    SELECT * FROM price_rows
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND volume IS NOT NULL
      AND close_price > 0 AND isfinite(close_price)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date, processing_date
                               ORDER BY volume DESC, close_price DESC) = 1
)
SELECT b.symbol, b.trade_date, b.processing_date, a.processing_date AS previous_processing_date,
       a.close_price AS old_close, b.close_price AS new_close,
       a.volume AS old_volume, b.volume AS new_volume
FROM deliveries b ASOF JOIN deliveries a
    ON a.symbol = b.symbol AND a.trade_date = b.trade_date AND b.processing_date > a.processing_date
WHERE a.close_price <> b.close_price OR a.volume <> b.volume
