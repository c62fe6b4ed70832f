-- Every observation of those concepts.
WITH units AS (
    SELECT * EXCLUDE (concept), unnest(json_keys(concept, '$.units')) AS unit_name,
           unnest(json_extract(concept, '$.units.*')) AS observations
    FROM @document_concepts
), observations AS (
    SELECT * EXCLUDE (observations), unnest(json_extract(observations, '$[*]')) AS o FROM units
)
SELECT * EXCLUDE (o, given_fy),
       json_extract_string(o, '$.start') AS period_start,
       json_extract_string(o, '$.end') AS period_end,
       TRY_CAST(json_extract_string(o, '$.digits') AS DECIMAL(38, 9)) AS val,
       json_extract_string(o, '$.accn') AS accn,
       TRY_CAST(@json_integer(given_fy) AS INT) AS fy,
       json_extract_string(o, '$.fp') AS fp,
       json_extract_string(o, '$.form') AS form,
       json_extract_string(o, '$.filed') AS filed,
       json_extract_string(o, '$.frame') AS frame
FROM (SELECT *, json_extract(o, '$.fy') AS given_fy FROM observations)
