-- Each filing with each ticker that its company ever had.
SELECT DISTINCT cik, accession_number, form, filing_date, symbol
FROM @typed_filings JOIN @company_symbols USING (cik)
WHERE form IS NOT NULL AND filing_date IS NOT NULL
