SELECT trade_date, count(*) AS n_symbols, count(*) FILTER (daily_return > 0) AS n_up,
       count(*) FILTER (daily_return < 0) AS n_down, avg(daily_return) AS market_return,
       100 * product(1 + avg(daily_return)) OVER (ORDER BY trade_date) AS index_level
FROM @daily_returns
WHERE daily_return BETWEEN -0.4 AND 0.4
GROUP BY trade_date
