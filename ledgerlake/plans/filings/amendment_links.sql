WITH filings AS (
    SELECT * FROM @typed_filings
    WHERE form IS NOT NULL AND filing_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cik, accession_number
        ORDER BY processing_date DESC, filing_date DESC, form DESC, report_date DESC NULLS LAST) = 1
)
SELECT a.cik, a.accession_number, a.form, a.filing_date, o.accession_number AS original_accession,
       (a.filing_date - o.filing_date)::INT AS days_after
FROM filings a LEFT JOIN filings o
    ON o.cik = a.cik AND o.report_date = a.report_date AND o.form || '/A' = a.form
   AND o.filing_date <= a.filing_date
WHERE ends_with(a.form, '/A')
QUALIFY row_number() OVER (PARTITION BY a.cik, a.accession_number
                           ORDER BY o.filing_date DESC, o.accession_number DESC) = 1
