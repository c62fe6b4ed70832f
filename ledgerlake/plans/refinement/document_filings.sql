-- Every filing of every filing response.
WITH positions AS (
    SELECT response_id, processing_date, json_extract_string(doc, '$.cik') AS cik,
           unnest(json_extract_string(recent, '$.accessionNumber[*]')) AS accession_number,
           unnest(json_extract_string(recent, '$.filingDate[*]')) AS filing_date,
           unnest(json_extract_string(recent, '$.reportDate[*]')) AS report_date,
           unnest(json_extract_string(recent, '$.form[*]')) AS form,
           unnest(json_extract_string(recent, '$.primaryDocument[*]')) AS primary_document,
           unnest(json_extract(recent, '$.isXBRL[*]')) AS tagged,
           unnest(json_extract(recent, '$.isInlineXBRL[*]')) AS tagged_inline
    FROM (SELECT *, json_extract(doc, '$.filings.recent') AS recent FROM @filing_bodies)
)
SELECT * EXCLUDE (tagged, tagged_inline),
       @json_integer(tagged) AS is_xbrl,
       @json_integer(tagged_inline) AS is_inlinexbrl,
       @filing_error_reason AS error_reason
FROM positions
