WITH months AS (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start,
           exp(sum(ln(1 + daily_return))) - 1 AS monthly_return
    FROM @daily_returns
    WHERE daily_return BETWEEN -0.4 AND 0.4
    GROUP BY ALL
), members AS (
    SELECT DISTINCT symbol, sic FROM @company_symbols JOIN @company_industries USING (cik)
)
SELECT sic, month_start, count(*) AS n_symbols, avg(monthly_return) AS mean_return,
       stddev_pop(monthly_return) AS dispersion
FROM months JOIN members USING (symbol)
GROUP BY ALL
