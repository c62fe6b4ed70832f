-- Price responses with doc, the body if it is well-formed, and whether it is well-shaped.
SELECT *, 'daily_prices' AS source,
       coalesce(json_type(doc, '$."Meta Data"') = 'OBJECT'
                AND json_type(doc, '$."Time Series (Daily)"') = 'OBJECT', false) AS accepted
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM price_responses)
