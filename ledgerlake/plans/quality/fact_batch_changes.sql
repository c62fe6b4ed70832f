WITH neighbours AS (
    SELECT processing_date AS later, lag(processing_date) OVER (ORDER BY processing_date) AS earlier
    FROM (SELECT DISTINCT processing_date FROM fact_rows)
    QUALIFY earlier IS NOT NULL
), observations AS (
    SELECT later, cik, bool_or(processing_date = earlier) AS was,
           bool_or(processing_date = later) AS still_is
    FROM neighbours JOIN fact_rows ON processing_date IN (earlier, later)
    WHERE cik IS NOT NULL
    GROUP BY later, cik, fact_name, unit_name, period_start, period_end, accn, val
)
SELECT later AS processing_date, cik, count(*) FILTER (NOT was) AS n_added,
       count(*) FILTER (NOT still_is) AS n_removed, count(*) FILTER (was AND still_is) AS n_kept
FROM observations
GROUP BY ALL
