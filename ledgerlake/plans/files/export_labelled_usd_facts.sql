SELECT processing_date, cik, entity_name, unit_name AS units, label, period_start, period_end, val,
       accn, fy, fp, form, filed
FROM @document_observations
WHERE unit_name = 'USD'
QUALIFY count(period_start) OVER (PARTITION BY processing_date, fact_name) > 0
