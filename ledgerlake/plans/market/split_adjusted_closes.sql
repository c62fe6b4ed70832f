WITH jumps AS (
    SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) / close_price AS q
    FROM @daily_closes
), splits AS (
    SELECT symbol, trade_date, close_price,
           [k FOR k IN [2, 3, 4, 5, 10, 1 / 2, 1 / 3, 1 / 4, 1 / 5, 1 / 10]
            IF abs(ln(q / k)) <= 0.1][1] AS split_ratio
    FROM jumps
)
SELECT *, close_price / (SELECT coalesce(product(split_ratio), 1) FROM splits b
                         WHERE b.symbol = a.symbol AND b.trade_date > a.trade_date
                           AND b.split_ratio IS NOT NULL) AS adjusted_close
FROM splits a
