WITH closes AS (SELECT *, date_trunc('month', trade_date)::DATE AS month_start FROM @daily_returns),
earnings AS (
    SELECT * FROM @reported_facts
    WHERE fact_name = 'EarningsPerShareBasic' AND unit_name = 'USD/shares'
      AND n_days BETWEEN 350 AND 380
), candidates AS (
    SELECT m.month_start, l.cik, l.symbol,
           (SELECT arg_max(e.val, (e.period_end, e.recency))::VARCHAR::DOUBLE FROM earnings e
            WHERE e.cik = l.cik AND e.filed < m.month_start)
           / (SELECT arg_max(c.close_price, c.trade_date) FROM closes c
              WHERE c.symbol = l.symbol AND c.month_start + INTERVAL 1 MONTH = m.month_start)
               AS earnings_yield,
           (SELECT product(1 + c.daily_return) - 1 FROM closes c
            WHERE c.symbol = l.symbol AND c.month_start = m.month_start
              AND c.daily_return BETWEEN -0.4 AND 0.4) AS gain
    FROM (SELECT DISTINCT month_start FROM closes) AS m, @company_symbols AS l
), holdings AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY earnings_yield, cik, symbol) - 1
                  AS position,
           count(*) OVER (PARTITION BY month_start) AS n
    FROM candidates
    WHERE earnings_yield IS NOT NULL
)
SELECT *, product(1 + mean_gain) OVER (PARTITION BY quintile ORDER BY month_start) AS wealth
FROM (
    SELECT month_start, (5 * position // n + 1)::INT AS quintile, count(*) AS n_holdings,
           avg(coalesce(gain, 0)) AS mean_gain
    FROM holdings
    GROUP BY ALL
)
