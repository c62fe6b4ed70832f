SELECT cik, period_end, revenue, net_income, assets,
       CASE WHEN revenue > 0 THEN (revenue - cost)::DOUBLE / revenue::DOUBLE END AS gross_margin,
       CASE WHEN revenue > 0 THEN net_income::DOUBLE / revenue::DOUBLE END AS net_margin,
       CASE WHEN assets > 0 THEN net_income::DOUBLE / assets::DOUBLE END AS return_on_assets,
       CASE WHEN equity > 0 THEN liabilities::DOUBLE / equity::DOUBLE END AS debt_to_equity
FROM @annual_statements
WHERE revenue IS NOT NULL OR net_income IS NOT NULL
