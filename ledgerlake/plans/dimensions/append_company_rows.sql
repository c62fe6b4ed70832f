WITH companies AS (
    SELECT @cik_number(w.cik) AS number, min(company_name) AS company_name
    FROM watchlist w
    GROUP BY number
)
SELECT company_id, cik, company_name, valid_from_date::VARCHAR AS valid_from_date,
       valid_to_date::VARCHAR AS valid_to_date, is_current
FROM dim_company
UNION ALL
SELECT (SELECT coalesce(max(company_id), 0) FROM dim_company) + row_number() OVER (ORDER BY number),
       number, company_name, '2026-03-02', '9999-12-31', true
FROM companies
WHERE number IS NOT NULL AND NOT EXISTS (FROM dim_company WHERE is_current AND cik = number)
