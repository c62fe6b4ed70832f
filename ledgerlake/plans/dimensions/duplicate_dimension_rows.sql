SELECT cik, accession_number, form_type, primary_document, is_xbrl, is_inlinexbrl, is_amendment,
       valid_from_date::VARCHAR AS valid_from_date, valid_to_date::VARCHAR AS valid_to_date,
       is_current, count(*) AS n_rows
FROM dim_filing
GROUP BY ALL
HAVING n_rows > 1
