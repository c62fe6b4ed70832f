WITH intervals AS (
    FROM (
        SELECT 'company' AS dimension, valid_from_date, valid_to_date FROM dim_company
        UNION ALL
        SELECT 'ticker', valid_from_date, valid_to_date FROM dim_ticker
        UNION ALL
        SELECT 'filing', valid_from_date, valid_to_date FROM dim_filing
    )
    WHERE valid_from_date < valid_to_date
), days AS (
    SELECT DISTINCT dimension, unnest([valid_from_date, valid_to_date]) AS change_date
    FROM intervals
)
SELECT dimension, change_date,
       count(*) FILTER (valid_from_date = change_date) AS n_opened,
       count(*) FILTER (valid_to_date = change_date) AS n_closed,
       count(*) FILTER (valid_from_date <= change_date AND change_date < valid_to_date) AS n_valid
FROM days JOIN intervals USING (dimension)
WHERE change_date <> DATE '9999-12-31'
GROUP BY ALL
