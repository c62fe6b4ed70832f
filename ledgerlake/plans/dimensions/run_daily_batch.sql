WITH taken AS @taken_responses,
load_dates AS (
    SELECT processing_date AS day FROM @entity_bodies
    UNION
    SELECT processing_date FROM ticker_responses
), facts AS (
    SELECT * FROM @document_observations
    WHERE response_id IN (SELECT response_id FROM taken WHERE source = 'company_facts')
), filings AS (
    SELECT * FROM @flatten_filings_all_columns JOIN taken USING (response_id)
    WHERE source = 'company_forms'
), listings AS @ingest_ticker_directory
SELECT 'company' AS dimension, cik, NULL::VARCHAR AS member, company_name AS attribute,
       valid_from_date, valid_to_date, is_current
FROM (WITH offered AS @company_offers(facts), existing AS @no_versions FROM @version_history(true))
UNION ALL
SELECT 'ticker', cik, ticker, exchange_name, valid_from_date, valid_to_date, is_current
FROM (WITH offered AS @ticker_offers(listings), existing AS @no_versions FROM @version_history(true))
UNION ALL
SELECT 'filing', cik, accession_number, form_type, valid_from_date, valid_to_date, is_current
FROM (WITH offered AS @filing_offers(filings), existing AS @no_versions FROM @version_history(true))
