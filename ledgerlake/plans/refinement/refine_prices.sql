SELECT * EXCLUDE (response_id, fetched_at) FROM @document_bars
