-- Fact responses with doc, the body if it is well-formed, and whether it is well-shaped.
SELECT *, 'company_facts' AS source,
       coalesce(json_type(doc, '$.facts') = 'OBJECT', false) AS accepted
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM fact_responses)
