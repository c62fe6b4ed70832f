WITH load_dates AS (SELECT DISTINCT processing_date AS day FROM filing_rows),
offered AS @filing_offers(filing_rows),
existing AS @filing_versions
SELECT id AS filing_id, * EXCLUDE (id) FROM @version_history(true)
