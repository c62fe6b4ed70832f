WITH days AS (
    SELECT cik, fact_name, unit_name, period_start, period_end, arg_max(val, recency) AS val,
           filed AS known_from
    FROM @reported_facts
    GROUP BY ALL
), changes AS (
    SELECT * FROM days
    QUALIFY val IS DISTINCT FROM lag(val) OVER (
        PARTITION BY cik, fact_name, unit_name, period_start, period_end ORDER BY known_from)
)
SELECT *, lead(known_from) OVER (PARTITION BY cik, fact_name, unit_name, period_start, period_end
                                 ORDER BY known_from) AS known_until
FROM changes
