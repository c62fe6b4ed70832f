SELECT source, date_trunc('hour', fetched_at) AS hour_start, count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (doc IS NULL) AS n_invalid_json,
       count(doc) FILTER (NOT accepted) AS n_invalid_structure
FROM @entity_bodies
GROUP BY ALL
