SELECT source, response_id, processing_date, request_key,
       CASE WHEN source = 'daily_prices' THEN json_extract_string(doc, '$."Meta Data"."2. Symbol"')
            ELSE repeat('0', greatest(0, 10 - length(cik))) || cik END AS document_key,
       CASE WHEN document_key IS NULL THEN 'missing' ELSE 'different' END AS problem
FROM (SELECT *, json_extract_string(doc, '$.cik') AS cik FROM @entity_bodies)
WHERE accepted AND document_key IS DISTINCT FROM request_key
