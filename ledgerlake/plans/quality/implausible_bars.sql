WITH bars AS (
    SELECT DISTINCT *,
        CASE WHEN NOT (isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price)
                       AND isfinite(close_price)) THEN 'not_finite'
             WHEN open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
                 THEN 'not_positive'
             WHEN high_price < low_price THEN 'high_below_low'
             WHEN open_price NOT BETWEEN low_price AND high_price
                  OR close_price NOT BETWEEN low_price AND high_price THEN 'outside_range'
             WHEN volume < 0 THEN 'negative_volume' END AS problem
    FROM price_rows
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT processing_date, symbol, trade_date, problem, count(*) AS n_bars
FROM bars
WHERE problem IS NOT NULL
GROUP BY ALL
