WITH offered AS (
    SELECT DISTINCT 'company' AS dimension, cik, NULL AS member, processing_date,
           [entity_name] AS tracked, cik IS NULL AS has_null
    FROM fact_rows
    WHERE entity_name IS NOT NULL AND period_end IS NOT NULL AND val IS NOT NULL
      AND accn IS NOT NULL AND form IS NOT NULL AND filed IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'ticker', @cik_number(cik), ticker, processing_date, [exchange_name],
           @cik_number(cik) IS NULL OR ticker IS NULL
    FROM listing_rows
    UNION ALL
    SELECT DISTINCT 'filing', @cik_number(cik), accession_number, processing_date,
           [form, primary_document, is_xbrl::VARCHAR, is_inlinexbrl::VARCHAR],
           @cik_number(cik) IS NULL OR accession_number IS NULL
    FROM filing_rows
    WHERE filing_date IS NOT NULL AND form IS NOT NULL AND primary_document IS NOT NULL
      AND is_xbrl IS NOT NULL AND is_inlinexbrl IS NOT NULL
)
SELECT dimension, cik, member, processing_date,
       CASE WHEN has_null THEN 'null_key' ELSE 'conflicting_key' END AS verdict, count(*) AS n_rows
FROM offered
GROUP BY dimension, cik, member, processing_date, has_null
HAVING has_null OR count(*) > 1
