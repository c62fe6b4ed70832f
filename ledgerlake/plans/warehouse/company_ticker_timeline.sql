SELECT company_id, ticker_id, cik, company_name, ticker, exchange_name,
       greatest(c.valid_from_date, t.valid_from_date)::VARCHAR AS valid_from_date,
       least(c.valid_to_date, t.valid_to_date)::VARCHAR AS valid_to_date
FROM dim_company c JOIN dim_ticker t USING (cik)
WHERE greatest(c.valid_from_date, t.valid_from_date) < least(c.valid_to_date, t.valid_to_date)
