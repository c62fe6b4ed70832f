WITH load_dates AS (SELECT DISTINCT processing_date AS day FROM fact_rows),
offered AS @company_offers(fact_rows),
existing AS (
    SELECT company_id AS id, struct_pack(cik) AS k, struct_pack(company_name) AS v, *
    FROM dim_company
)
SELECT id AS company_id, * EXCLUDE (id) FROM @version_history(true)
