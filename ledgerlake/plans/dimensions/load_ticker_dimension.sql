WITH load_dates AS (SELECT DISTINCT processing_date AS day FROM listing_rows),
offered AS @ticker_offers(listing_rows),
existing AS (
    SELECT ticker_id AS id, struct_pack(cik, ticker) AS k, struct_pack(exchange_name) AS v, *
    FROM dim_ticker
)
SELECT id AS ticker_id, * EXCLUDE (id) FROM @version_history(true)
