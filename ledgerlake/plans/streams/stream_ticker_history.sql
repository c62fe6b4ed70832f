WITH load_dates AS (SELECT DISTINCT processing_date AS day FROM listing_rows),
offered AS @ticker_offers(listing_rows),
existing AS @no_versions
SELECT * EXCLUDE (id) FROM @version_history(true)
