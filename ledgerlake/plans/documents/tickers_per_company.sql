SELECT *,
       row_number() OVER (PARTITION BY processing_date ORDER BY n_tickers DESC, company_name) AS place
FROM (
    SELECT processing_date, company_name, count(DISTINCT ticker) AS n_tickers
    FROM @directory_listings
    WHERE company_name IS NOT NULL
    GROUP BY ALL
)
