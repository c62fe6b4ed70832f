SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_number,
       lag(trade_date) OVER (ORDER BY trade_date) AS previous_trade_date,
       count(DISTINCT symbol) AS n_symbols
FROM @document_bars
WHERE trade_date IS NOT NULL
GROUP BY trade_date
