WITH load_dates AS (SELECT DISTINCT processing_date AS day FROM fact_rows),
offered AS @company_offers(fact_rows),
existing AS @no_versions
SELECT id AS company_id, * EXCLUDE (id) FROM @version_history(true)
