WITH versions AS (
    SELECT * FROM dim_filing WHERE cik IS NOT NULL AND accession_number IS NOT NULL
), cuts AS (
    SELECT *, lead(day) OVER (PARTITION BY cik, accession_number ORDER BY day) AS next_day
    FROM (SELECT DISTINCT cik, accession_number, unnest([valid_from_date, valid_to_date]) AS day
          FROM versions)
), prevailing AS (
    SELECT cik, accession_number, form_type, primary_document, is_xbrl, is_inlinexbrl,
           is_amendment, day, next_day
    FROM cuts JOIN versions USING (cik, accession_number)
    WHERE valid_from_date <= day AND day < valid_to_date
    QUALIFY row_number() OVER (PARTITION BY cik, accession_number, day
                               ORDER BY valid_from_date DESC, filing_id DESC) = 1
), runs AS (
    -- The spans of one unbroken run have the same number of other days before them.
    SELECT *, (next_day - DATE '0001-01-01') - sum(next_day - day) OVER (
        PARTITION BY cik, accession_number, form_type, primary_document, is_xbrl, is_inlinexbrl,
                     is_amendment
        ORDER BY day) AS run
    FROM prevailing
)
SELECT * EXCLUDE (run)
FROM (SELECT * EXCLUDE (day, next_day), min(day)::VARCHAR AS valid_from_date,
             max(next_day)::VARCHAR AS valid_to_date,
             max(next_day) = DATE '9999-12-31' AS is_current
      FROM runs
      GROUP BY ALL)
