WITH listed AS @typed_filings,
reported AS (
    SELECT *, accn AS accession_number FROM fact_rows WHERE cik IS NOT NULL AND accn IS NOT NULL
)
SELECT cik, accession_number, 'unlisted' AS problem, min(form) AS form,
       max(processing_date) AS last_processing_date
FROM reported ANTI JOIN listed USING (cik, accession_number)
GROUP BY cik, accession_number
UNION ALL
SELECT cik, accession_number, 'no_facts', min(form), max(processing_date)
FROM listed ANTI JOIN reported USING (cik, accession_number)
GROUP BY cik, accession_number
HAVING bool_or(form IN ('10-K', '10-Q') AND is_xbrl = 1)
