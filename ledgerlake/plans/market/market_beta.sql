SELECT symbol, count(*) AS n_days,
       CASE WHEN count(DISTINCT market_return) > 1
            THEN regr_slope(daily_return, market_return) END AS beta,
       CASE WHEN count(DISTINCT market_return) > 1
            THEN regr_intercept(daily_return, market_return) END AS alpha,
       CASE WHEN count(DISTINCT market_return) > 1 AND count(DISTINCT daily_return) > 1
            THEN corr(daily_return, market_return) END AS correlation
FROM @daily_returns JOIN @market_index USING (trade_date)
WHERE daily_return BETWEEN -0.4 AND 0.4
GROUP BY symbol
HAVING n_days >= 60
