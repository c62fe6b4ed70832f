SELECT cik, accession_number, min(processing_date) AS first_processing_date,
       (SELECT coalesce(max(filing_id), 0) FROM dim_filing)
       + row_number() OVER (ORDER BY min(processing_date), cik, accession_number) AS filing_id
FROM @typed_filings
ANTI JOIN dim_filing USING (cik, accession_number)
GROUP BY cik, accession_number
