SELECT cik, accession_number, min(filing_date) AS filing_date, min(processing_date) AS first_seen,
       max(processing_date) AS last_seen, count(DISTINCT processing_date) AS n_batches,
       (min(processing_date) - min(filing_date))::INT AS lag_days
FROM @typed_filings
WHERE filing_date IS NOT NULL
GROUP BY cik, accession_number
