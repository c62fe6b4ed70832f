WITH listed AS (
    SELECT symbol, trade_date, close_price, ticker_id, cik
    FROM @daily_closes LEFT JOIN dim_ticker
        ON ticker = symbol AND valid_from_date <= trade_date AND trade_date < valid_to_date
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
                               ORDER BY valid_from_date DESC, ticker_id DESC) = 1
)
SELECT *, (SELECT company_id FROM dim_company c
           WHERE c.cik = listed.cik AND valid_from_date <= trade_date AND trade_date < valid_to_date
           ORDER BY valid_from_date DESC, company_id DESC LIMIT 1) AS company_id
FROM listed
