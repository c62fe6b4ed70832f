WITH closes AS MATERIALIZED @split_adjusted_closes,
falls AS (
    SELECT a.symbol, a.trade_date, round(1 - a.adjusted_close / max(b.adjusted_close), 9) AS fall
    FROM closes a JOIN closes b ON a.symbol = b.symbol AND b.trade_date <= a.trade_date
    GROUP BY a.symbol, a.trade_date, a.adjusted_close
)
SELECT symbol, count(*) AS n_days, max(fall) AS max_drawdown,
       first(trade_date ORDER BY fall DESC, trade_date) AS trough_date,
       last(fall ORDER BY trade_date) AS last_drawdown
FROM falls
GROUP BY symbol
