WITH moves AS (
    SELECT symbol, trade_date, daily_return - coalesce(market_return, 0) AS excess,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS day_number
    FROM @daily_returns LEFT JOIN @market_index USING (trade_date)
    WHERE daily_return IS NOT NULL
), events AS (
    SELECT cik, accession_number, form, filing_date, symbol, min(day_number) AS event_number
    FROM @filing_symbols JOIN moves USING (symbol)
    WHERE trade_date - filing_date BETWEEN 0 AND 7
    GROUP BY ALL
)
SELECT form, (day_number - event_number)::INT AS day_offset, count(*) AS n_events,
       avg(excess) AS mean_excess,
       sum(avg(excess)) OVER (PARTITION BY form ORDER BY day_offset) AS cumulative_excess
FROM events JOIN moves USING (symbol)
WHERE day_offset BETWEEN -5 AND 20 AND excess BETWEEN -0.4 AND 0.4
GROUP BY form, day_offset
