WITH periods AS (
    SELECT cik, CASE WHEN n_days BETWEEN 80 AND 100 THEN 'quarter'
                     WHEN n_days BETWEEN 350 AND 380 THEN 'year' END AS period_kind,
           period_end, arg_max(val, recency) AS revenue
    FROM @reported_facts
    WHERE fact_name = 'Revenues' AND unit_name = 'USD' AND period_kind IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT arg_max(revenue, period_end) FROM periods b
               WHERE b.cik = a.cik AND b.period_kind = a.period_kind
                 AND a.period_end - b.period_end BETWEEN 350 AND 380) AS prior_revenue
    FROM periods a
)
SELECT *, CASE WHEN prior_revenue > 0 THEN revenue::DOUBLE / prior_revenue::DOUBLE - 1 END AS growth
FROM compared
