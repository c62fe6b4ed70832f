-- The responses of the three feeds that are asked about one company or ticker.
SELECT * FROM @filing_bodies
UNION ALL
SELECT * FROM @fact_bodies
UNION ALL
SELECT * FROM @price_bodies
