SELECT date_trunc('quarter', filed)::DATE AS quarter_start, count(*) AS n_events,
       regr_intercept(reaction, surprise) AS intercept, regr_slope(reaction, surprise) AS slope,
       regr_r2(reaction, surprise) AS r_squared
FROM @earnings_events
GROUP BY quarter_start
HAVING n_events >= 10 AND count(DISTINCT surprise) > 1 AND count(DISTINCT reaction) > 1
