-- Directory responses with doc, the body if it is well-formed, and whether it is well-shaped.
SELECT *, 'company_tickers' AS source,
       coalesce(json_type(doc, '$.fields') = 'ARRAY' AND json_type(doc, '$.data') = 'ARRAY', false)
           AS accepted
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM ticker_responses)
