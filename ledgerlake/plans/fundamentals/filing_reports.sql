-- Each filing's report of each figure.
SELECT * FROM @reported_facts
QUALIFY row_number() OVER (PARTITION BY cik, accn, fact_name, unit_name, period_start, period_end
                           ORDER BY processing_date DESC, filed DESC, val DESC) = 1
