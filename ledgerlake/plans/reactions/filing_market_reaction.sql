WITH moves AS (
    SELECT symbol, trade_date, daily_return, daily_return - coalesce(market_return, 0) AS excess
    FROM @daily_returns LEFT JOIN @market_index USING (trade_date)
    WHERE daily_return IS NOT NULL
), first_three AS (
    SELECT * FROM @filing_symbols JOIN moves USING (symbol)
    WHERE trade_date >= filing_date
    QUALIFY row_number() OVER (PARTITION BY cik, accession_number, form, filing_date, symbol
                               ORDER BY trade_date) <= 3
)
SELECT cik, accession_number, form, filing_date, symbol, min(trade_date) AS event_date,
       sum(daily_return) AS raw_return, sum(excess) AS abnormal_return
FROM first_three
GROUP BY ALL
HAVING count(*) = 3 AND event_date - filing_date <= 7
