SELECT symbol, trade_date, arg_max(close_price, (processing_date, close_price)) AS close_price
FROM price_rows
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0 AND isfinite(close_price)
GROUP BY ALL
