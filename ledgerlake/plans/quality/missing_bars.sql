WITH present AS (
    SELECT processing_date, symbol, trade_date FROM price_rows
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
)
SELECT processing_date, symbol, trade_date
FROM (SELECT DISTINCT processing_date, symbol FROM present)
JOIN (SELECT DISTINCT processing_date, trade_date FROM present) USING (processing_date)
EXCEPT
SELECT * FROM present
