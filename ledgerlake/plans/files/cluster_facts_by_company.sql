SELECT cik, count(*) AS n_rows, count(DISTINCT fact_name) AS n_concepts,
       count(DISTINCT accn) AS n_filings, max(processing_date) AS last_processing_date
FROM fact_rows
GROUP BY ALL
