WITH filings AS (
    SELECT *, year(filing_date)::INT AS filing_year FROM @typed_filings
    WHERE form IS NOT NULL AND filing_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cik, accession_number
        ORDER BY processing_date DESC, filing_date DESC, form DESC, is_inlinexbrl DESC NULLS LAST) = 1
)
SELECT filing_year, form, count(*) AS n_filings, count(DISTINCT cik) AS n_companies,
       count(*) FILTER (ends_with(form, '/A')) AS n_amendments,
       count(*) FILTER (is_inlinexbrl = 1) AS n_inline
FROM filings
GROUP BY CUBE (filing_year, form)
