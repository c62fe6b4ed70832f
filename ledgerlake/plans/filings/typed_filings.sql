-- The flat filings that have a key, with an integer cik and real dates or nulls.
SELECT * REPLACE (@cik_number(cik) AS cik, @real_day(filing_date) AS filing_date,
                  @real_day(report_date) AS report_date)
FROM filing_rows
WHERE @cik_number(cik) IS NOT NULL AND accession_number IS NOT NULL
