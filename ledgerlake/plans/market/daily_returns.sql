SELECT *, close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) - 1
              AS daily_return
FROM @daily_closes
