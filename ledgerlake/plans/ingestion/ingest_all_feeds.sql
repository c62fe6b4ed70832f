SELECT source, response_id, processing_date, request_key, reason_error, body AS raw_data
FROM @taken_responses
WHERE route = 'dlq'
