SELECT a.response_id AS filing_response_id, b.response_id AS fact_response_id, request_key,
       processing_date, greatest(a.fetched_at, b.fetched_at) AS ready_at
FROM @filing_bodies AS a JOIN @fact_bodies AS b USING (request_key, processing_date)
WHERE a.accepted AND b.accepted
  AND b.fetched_at BETWEEN a.fetched_at - INTERVAL 1 HOUR AND a.fetched_at + INTERVAL 1 HOUR
