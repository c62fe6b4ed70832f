SELECT *, min(processing_date) OVER bar AS first_processing_date
FROM price_rows
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND volume IS NOT NULL
  AND COLUMNS('_price') > 0 AND isfinite(COLUMNS('_price'))
WINDOW bar AS (PARTITION BY symbol, trade_date)
QUALIFY row_number() OVER (bar ORDER BY processing_date DESC, volume DESC, close_price DESC,
                                        open_price DESC, high_price DESC, low_price DESC) = 1
