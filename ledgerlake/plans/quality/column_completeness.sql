SELECT * FROM @filled_columns(listing_rows)
UNION ALL
SELECT * FROM @filled_columns(filing_rows)
UNION ALL
SELECT * FROM @filled_columns(fact_rows)
UNION ALL
SELECT * FROM @filled_columns(price_rows)
