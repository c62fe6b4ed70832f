SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, response_id
FROM @document_bars
WHERE error_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
                           ORDER BY processing_date DESC, fetched_at DESC, response_id DESC) = 1
