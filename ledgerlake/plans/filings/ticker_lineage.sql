WITH RECURSIVE holdings AS (
    SELECT DISTINCT * FROM (
        SELECT cik, symbol AS ticker FROM @company_symbols
        UNION ALL
        SELECT cik, ticker FROM dim_ticker WHERE cik IS NOT NULL AND ticker IS NOT NULL
    )
), links AS (
    SELECT DISTINCT a.ticker, b.ticker AS other FROM holdings a JOIN holdings b USING (cik)
), reach(ticker, other) AS (
    SELECT * FROM links
    UNION
    SELECT reach.ticker, links.other FROM reach JOIN links ON links.ticker = reach.other
)
SELECT reach.ticker, min(other) AS lineage, count(DISTINCT other) AS n_tickers,
       count(DISTINCT cik) AS n_companies
FROM reach JOIN holdings ON holdings.ticker = reach.other
GROUP BY reach.ticker
