WITH quarters AS (
    SELECT * FROM @reported_facts
    WHERE fact_name = 'NetIncomeLoss' AND unit_name = 'USD' AND form = '10-Q'
      AND n_days BETWEEN 80 AND 100
), latest AS (
    SELECT cik, accn, filed, max(period_end) AS latest_end,
           arg_max(val, (period_end, processing_date, val))::DOUBLE AS a
    FROM quarters
    GROUP BY ALL
), reports AS (
    SELECT cik, accn, filed, a, arg_max(val, (period_end, processing_date, val))::DOUBLE AS b
    FROM latest JOIN quarters USING (cik, accn, filed)
    WHERE latest_end - period_end BETWEEN 350 AND 380
    GROUP BY ALL
), moves AS (
    SELECT cik, accn, filed, symbol, (a - b) / (abs(a) + abs(b)) AS surprise,
           arg_min(close_price, trade_date) FILTER (trade_date > filed)
           / arg_max(close_price, trade_date) FILTER (trade_date < filed) - 1 AS move
    FROM reports JOIN @company_symbols USING (cik) JOIN @daily_closes USING (symbol)
    WHERE abs(trade_date - filed) <= 7 AND abs(a) + abs(b) > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (move), greatest(-0.4, least(0.4, move)) AS reaction FROM moves WHERE move IS NOT NULL
