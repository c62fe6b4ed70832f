-- The versions after all loads. The argument says whether missing keys are closed. The enclosing
-- statement defines load_dates(day), offered(k, v, day) and existing(id, k, v, valid_from_date,
-- valid_to_date, is_current), where k is the key and v the tracked values.
-- A key's value is confirmed by a date that offers just it, and ended by one that offers just
-- another value or nothing.
WITH offers AS (
    SELECT k, day, count(*) AS n, any_value(v) AS v
    FROM (SELECT DISTINCT * FROM offered)
    GROUP BY ALL
), endings AS (
    SELECT c.k, c.v, d.day
    FROM (SELECT k, v FROM existing UNION SELECT k, v FROM offered) AS c
    CROSS JOIN load_dates d
    LEFT JOIN offers o ON o.k IS NOT DISTINCT FROM c.k AND o.day = d.day
    WHERE (o.n IS NULL AND $1) OR (o.n = 1 AND o.v IS DISTINCT FROM c.v)
), confirmations AS (
    SELECT k, v, day,
           (SELECT max(e.day) FROM endings e
            WHERE e.k IS NOT DISTINCT FROM o.k AND e.v IS NOT DISTINCT FROM o.v
              AND e.day < o.day) AS last_ended
    FROM offers o
    WHERE n = 1
), opened AS (
    SELECT k, v, min(day) AS day
    FROM confirmations c
    WHERE last_ended IS NOT NULL OR NOT EXISTS (
        FROM existing x
        WHERE x.is_current AND x.k IS NOT DISTINCT FROM c.k AND x.v IS NOT DISTINCT FROM c.v)
    GROUP BY k, v, last_ended
), once_current AS (
    SELECT id, k, v, valid_from_date, valid_to_date, DATE '0001-01-01' AS since
    FROM existing
    WHERE is_current
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM existing) + row_number() OVER (ORDER BY day, k),
           k, v, day, DATE '9999-12-31', day
    FROM opened
), judged AS (
    SELECT *, (SELECT min(e.day) FROM endings e
               WHERE e.k IS NOT DISTINCT FROM o.k AND e.v IS NOT DISTINCT FROM o.v
                 AND e.day > o.since) AS closed_on
    FROM once_current o
)
SELECT id, unnest(k), unnest(v), valid_from_date::VARCHAR AS valid_from_date,
       valid_to_date::VARCHAR AS valid_to_date, is_current
FROM (
    SELECT id, k, v, valid_from_date, valid_to_date, is_current FROM existing WHERE NOT is_current
    UNION ALL
    SELECT id, k, v, valid_from_date, coalesce(closed_on, valid_to_date), closed_on IS NULL
    FROM judged
)
