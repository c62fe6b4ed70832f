SELECT @cik_number(given_cik) AS cik, arg_max(sic, (fetched_at, response_id)) AS sic
FROM (
    SELECT *, json_extract_string(doc, '$.cik') AS given_cik, json_extract_string(doc, '$.sic') AS sic
    FROM @filing_bodies
)
WHERE cik IS NOT NULL AND sic <> ''
GROUP BY cik
