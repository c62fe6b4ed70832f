-- An empty dimension with the types of the offered rows.
SELECT 0::BIGINT AS id, k, v, day AS valid_from_date, day AS valid_to_date, true AS is_current
FROM offered
LIMIT 0
