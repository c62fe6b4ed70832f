WITH volumes AS (
    SELECT symbol, trade_date, arg_max(volume, (processing_date, volume)) AS volume
    FROM price_rows
    WHERE volume >= 0
    GROUP BY ALL
), pairs AS (
    SELECT form, max(volume) FILTER (trade_date >= filing_date) AS peak,
           avg(volume) FILTER (trade_date < filing_date) AS usual,
           count(*) FILTER (trade_date < filing_date) AS n_before
    FROM @filing_symbols JOIN volumes USING (symbol)
    WHERE trade_date - filing_date BETWEEN -30 AND 3
    GROUP BY cik, accession_number, form, filing_date, symbol
)
SELECT form, count(*) AS n_events, avg(peak / usual) AS mean_ratio,
       count(*) FILTER (peak / usual > 2) AS n_spikes
FROM pairs
WHERE peak IS NOT NULL AND n_before >= 10 AND usual > 0
GROUP BY form
