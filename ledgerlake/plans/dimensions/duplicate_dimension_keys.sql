SELECT cik, accession_number, count(*) AS n_rows, count(*) FILTER (is_current) AS n_current
FROM dim_filing
GROUP BY ALL
HAVING n_rows > 1
