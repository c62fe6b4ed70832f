SELECT quintile, count(*) AS n_events, avg(surprise) AS mean_surprise, avg(reaction) AS mean_reaction
FROM (
    SELECT *, (5 * (row_number() OVER (ORDER BY surprise, cik, accn, filed, symbol) - 1)
               // count(*) OVER () + 1)::INT AS quintile
    FROM @earnings_events
)
GROUP BY quintile
