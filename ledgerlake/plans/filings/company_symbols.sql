SELECT DISTINCT @cik_number(cik) AS cik, ticker AS symbol
FROM listing_rows
WHERE @cik_number(cik) IS NOT NULL AND ticker IS NOT NULL
