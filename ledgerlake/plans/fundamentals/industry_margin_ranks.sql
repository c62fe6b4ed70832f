WITH margins AS (
    SELECT cik, max(period_end) AS period_end, arg_max(net_margin, period_end) AS net_margin
    FROM @annual_financial_ratios
    WHERE net_margin IS NOT NULL
    GROUP BY cik
)
SELECT cik, sic, period_end, net_margin, rank() OVER (peers ORDER BY net_margin DESC) AS margin_rank,
       count(*) OVER peers AS n_peers, median(net_margin) OVER peers AS peer_median
FROM margins JOIN @company_industries USING (cik)
WINDOW peers AS (PARTITION BY sic)
