WITH companies AS (
    SELECT fact_name, unit_name, frame, cik, arg_max(val, (processing_date, val)) AS val
    FROM fact_rows
    WHERE cik IS NOT NULL AND frame IS NOT NULL AND val IS NOT NULL
    GROUP BY ALL
)
SELECT fact_name, unit_name, frame, (row_number() OVER (peers ORDER BY val DESC, cik))::INT AS place,
       cik, val, count(*) OVER peers AS n_companies
FROM companies
WINDOW peers AS (PARTITION BY fact_name, unit_name, frame)
QUALIFY place <= 10
