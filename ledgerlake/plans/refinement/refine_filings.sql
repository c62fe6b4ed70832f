SELECT * EXCLUDE (response_id) FROM @document_filings
