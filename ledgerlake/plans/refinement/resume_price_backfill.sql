SELECT processing_date, symbol,
       count(*) - count(error_reason) AS silver_rows,
       count(error_reason) AS dead_letter_rows,
       max(trade_date) FILTER (error_reason IS NULL) AS last_trade_date
FROM @refine_prices
GROUP BY ALL
