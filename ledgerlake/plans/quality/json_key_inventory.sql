WITH objects AS (
    SELECT source, processing_date, '$' AS path, doc::JSON AS object FROM @entity_bodies
    UNION ALL
    SELECT source, processing_date, '$.filings.recent', json_extract(doc, '$.filings.recent')
    FROM @filing_bodies
    UNION ALL
    SELECT source, processing_date, '$.facts', json_extract(doc, '$.facts') FROM @fact_bodies
    UNION ALL
    SELECT source, processing_date, '$.Meta Data', json_extract(doc, '$."Meta Data"')
    FROM @price_bodies
), members AS (
    SELECT source, processing_date, path, unnest(json_keys(object)) AS member,
           lower(unnest(json_type(object, '$.*'))) AS kind
    FROM objects
)
SELECT source, processing_date, path, member,
       CASE WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            WHEN kind = 'varchar' THEN 'string' ELSE kind END AS json_type,
       count(*) AS n_documents
FROM members
GROUP BY ALL
