-- Companies are loaded in two runs, as the hand-supplied rows come between them.
WITH taken AS @taken_responses,
facts AS (
    SELECT * FROM @document_observations
    WHERE response_id IN (SELECT response_id FROM taken WHERE source = 'company_facts')
), filings AS (
    SELECT * FROM @flatten_filings_all_columns JOIN taken USING (response_id)
    WHERE source = 'company_forms'
), listings AS @ingest_ticker_directory,
loaded_companies AS @load_company_dimension,
extended_companies AS (WITH dim_company AS (FROM loaded_companies) FROM @append_company_rows)
SELECT 'company' AS dimension, id AS version_id, cik, NULL::VARCHAR AS member,
       company_name AS attribute, valid_from_date, valid_to_date, is_current
FROM (
    WITH load_dates AS (
        SELECT DISTINCT processing_date AS day FROM fact_responses
        WHERE processing_date > DATE '2026-03-02'
          AND processing_date > ALL (SELECT processing_date FROM fact_rows)
    ), offered AS (FROM @company_offers(facts) WHERE day IN (FROM load_dates)),
    existing AS (
        SELECT company_id AS id, struct_pack(cik) AS k, struct_pack(company_name) AS v,
               valid_from_date::DATE AS valid_from_date, valid_to_date::DATE AS valid_to_date,
               is_current
        FROM extended_companies
    )
    FROM @version_history(true)
)
UNION ALL
SELECT 'ticker', id, cik, ticker, exchange_name, valid_from_date, valid_to_date, is_current
FROM (
    WITH later AS (
        SELECT processing_date AS day FROM ticker_responses
        WHERE processing_date > ALL (SELECT processing_date FROM listing_rows)
    ), load_dates AS (FROM later UNION SELECT processing_date FROM listing_rows),
    offered AS (
        FROM @ticker_offers(listing_rows)
        UNION ALL
        FROM @ticker_offers(listings) WHERE day IN (FROM later)
    ), existing AS (
        SELECT ticker_id AS id, struct_pack(cik, ticker) AS k, struct_pack(exchange_name) AS v, *
        FROM dim_ticker
    )
    FROM @version_history(true)
)
UNION ALL
SELECT 'filing', id, cik, accession_number, form_type, valid_from_date, valid_to_date, is_current
FROM (
    WITH later AS (
        SELECT processing_date AS day FROM filing_responses
        WHERE processing_date > ALL (SELECT processing_date FROM filing_rows)
    ), load_dates AS (FROM later UNION SELECT processing_date FROM filing_rows),
    offered AS (
        FROM @filing_offers(filing_rows)
        UNION ALL
        FROM @filing_offers(filings) WHERE day IN (FROM later)
    ), existing AS @filing_versions
    FROM @version_history(true)
)
