WITH concepts AS (
    SELECT fact_name, min(label) AS label, count(*) AS n_documents
    FROM @document_concepts
    GROUP BY ALL
)
SELECT fact_name, c.label, n_documents, count(o.unit_name) AS n_observations,
       count(*) FILTER (unit_name = 'USD') > 0 AS has_usd,
       count(period_start) FILTER (unit_name = 'USD') > 0 AS is_usd_duration
FROM concepts c LEFT JOIN @document_observations AS o USING (fact_name)
GROUP BY ALL
