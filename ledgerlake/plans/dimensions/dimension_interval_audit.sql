WITH versions AS (
    SELECT 'company' AS dimension, company_id AS version_id, cik, '' AS member,
           valid_from_date AS opens, valid_to_date AS closes, is_current
    FROM dim_company
    UNION ALL
    SELECT 'ticker', ticker_id, cik, ticker, valid_from_date, valid_to_date, is_current
    FROM dim_ticker
    UNION ALL
    SELECT 'filing', filing_id, cik, accession_number, valid_from_date, valid_to_date, is_current
    FROM dim_filing
)
SELECT dimension, version_id, 'null_key' AS fault FROM versions WHERE cik IS NULL OR member IS NULL
UNION ALL
SELECT dimension, version_id, 'empty_interval' FROM versions WHERE closes <= opens
UNION ALL
SELECT dimension, version_id, 'flag_mismatch' FROM versions
WHERE is_current <> (closes = DATE '9999-12-31')
UNION ALL
SELECT DISTINCT dimension, a.version_id, 'overlap'
FROM versions a JOIN versions b USING (dimension, cik, member)
WHERE a.version_id <> b.version_id AND greatest(a.opens, b.opens) < least(a.closes, b.closes)
