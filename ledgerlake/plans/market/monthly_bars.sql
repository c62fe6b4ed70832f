SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start,
       first(open_price ORDER BY trade_date) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, last(close_price ORDER BY trade_date) AS close_price,
       sum(volume)::BIGINT AS volume, count(*) AS n_days
FROM @merge_price_history
GROUP BY ALL
