WITH lines AS (
    SELECT processing_date, regexp_replace(body, '[\r\n]', ' ', 'g') AS line,
           CASE WHEN json_valid(line) THEN line::JSON END AS value,
           CASE WHEN json_type(value) = 'ARRAY' THEN json_extract(value, '$[*]') ELSE [value] END
               AS elements,
           len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT']) > 0 AS is_corrupt
    FROM fact_responses
    WHERE regexp_matches(body, '\S')
), documents AS (
    SELECT processing_date, unnest(elements) AS doc FROM lines WHERE NOT is_corrupt
)
SELECT processing_date, false AS is_corrupt, @json_integer(given_cik) AS cik,
       json_extract_string(doc, '$.entityName') AS entity_name,
       coalesce(len(json_keys(doc, '$.facts."us-gaap"')), 0) AS n_concepts
FROM (SELECT *, json_extract(doc, '$.cik') AS given_cik FROM documents)
UNION ALL
SELECT processing_date, true, NULL, NULL, NULL FROM lines WHERE is_corrupt
