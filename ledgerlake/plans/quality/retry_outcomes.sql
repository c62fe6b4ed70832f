WITH attempts AS (
    SELECT *, row_number() OVER (request ORDER BY fetched_at, NOT accepted) AS attempt,
           count(*) FILTER (accepted) OVER (request ORDER BY fetched_at, response_id) AS answer,
           min(fetched_at) FILTER (accepted) OVER request AS answered_at
    FROM @entity_bodies
    WINDOW request AS (PARTITION BY source, processing_date, request_key)
)
SELECT source, processing_date,
       count(*) FILTER (attempt = 1 AND accepted) AS n_at_once,
       count(answered_at) FILTER (attempt = 1 AND NOT accepted) AS n_recovered,
       count(*) FILTER (attempt = 1 AND answered_at IS NULL) AS n_lost,
       avg(date_sub('second', fetched_at, answered_at)) FILTER (attempt = 1 AND NOT accepted)
           AS mean_wait_seconds,
       count(*) FILTER (accepted AND answer > 1) AS n_surplus
FROM attempts
GROUP BY ALL
