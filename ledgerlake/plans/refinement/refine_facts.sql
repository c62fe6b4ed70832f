SELECT * EXCLUDE (response_id, label), @fact_error_reason AS error_reason
FROM @document_observations
