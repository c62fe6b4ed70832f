WITH facts AS @reported_facts,
known AS (
    SELECT symbol, trade_date, cik, close_price,
           (SELECT arg_max(val, (period_end, recency)) FROM facts f
            WHERE f.cik = l.cik AND filed < trade_date
              AND fact_name = 'SharesOutstanding' AND unit_name = 'shares') AS shares,
           (SELECT arg_max(val, (period_end, recency)) FROM facts f
            WHERE f.cik = l.cik AND filed < trade_date AND n_days BETWEEN 350 AND 380
              AND fact_name = 'EarningsPerShareBasic' AND unit_name = 'USD/shares') AS annual_eps
    FROM @daily_closes JOIN @company_symbols AS l USING (symbol)
)
SELECT *, close_price * shares::DOUBLE AS market_value,
       CASE WHEN annual_eps > 0 THEN close_price / annual_eps::DOUBLE END AS price_earnings
FROM known
