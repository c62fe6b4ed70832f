-- Every us-gaap concept of every fact document. Numeric values are turned into the text member
-- "digits" beforehand, as the JSON reader would pass them through a double.
WITH documents AS (
    SELECT response_id, processing_date, json_extract(doc, '$.cik') AS given_cik,
           regexp_replace(doc, '"val"\s*:\s*(-?[0-9][-+.0-9eE]*)', '"digits":"\1"', 'g') AS doc
    FROM @fact_bodies
), concepts AS (
    SELECT response_id, processing_date, @json_integer(given_cik) AS cik,
           json_extract_string(doc, '$.entityName') AS entity_name,
           unnest(json_keys(doc, '$.facts."us-gaap"')) AS fact_name,
           unnest(json_extract(doc, '$.facts."us-gaap".*')) AS concept
    FROM documents
)
SELECT *, json_extract_string(concept, '$.label') AS label FROM concepts
