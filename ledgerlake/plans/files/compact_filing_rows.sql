SELECT * FROM filing_rows
