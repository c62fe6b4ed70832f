SELECT processing_date, cik, company_name, ticker, exchange_name
FROM @directory_listings
WHERE cik IN (SELECT cik FROM watchlist)
