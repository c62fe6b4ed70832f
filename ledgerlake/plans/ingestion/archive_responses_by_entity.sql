-- Warsaw is two hours ahead of UTC from 01:00 UTC on the last Sunday of March to that time on the
-- last Sunday of October, and one hour ahead otherwise.
WITH summers AS (
    SELECT *, make_date(year(fetched_at), 3, 31) AS march,
           make_date(year(fetched_at), 10, 31) AS october,
           fetched_at >= march - dayofweek(march)::INT + INTERVAL 1 HOUR
           AND fetched_at < october - dayofweek(october)::INT + INTERVAL 1 HOUR AS is_summer
    FROM @entity_bodies
)
SELECT source, response_id, processing_date, request_key,
       strftime(fetched_at + to_hours(1 + is_summer::INT), '%Y-%m-%d %H_%M_%S') AS ingest_stamp,
       length(body) AS body_chars
FROM summers
WHERE body IS NOT NULL
