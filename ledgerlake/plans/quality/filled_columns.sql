SELECT '$1' AS table_name, processing_date, column_name, n_rows, n_filled,
       n_filled / n_rows AS filled_share
FROM (
    UNPIVOT (SELECT processing_date, count(*) AS n_rows, count(COLUMNS(* EXCLUDE (processing_date)))
             FROM $1 GROUP BY processing_date)
    ON COLUMNS(* EXCLUDE (processing_date, n_rows)) INTO NAME column_name VALUE n_filled
)
