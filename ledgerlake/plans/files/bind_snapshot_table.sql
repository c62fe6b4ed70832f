SELECT processing_date, count(*) AS n_rows, count(DISTINCT cik) AS n_ciks,
       count(DISTINCT accession_number) AS n_accessions
FROM filing_rows
GROUP BY ALL
