SELECT DISTINCT ON (cik, entity_name, fact_name, unit_name, period_start, period_end, val, accn,
                    fy, fp, form, filed, frame) *
FROM fact_rows
ORDER BY processing_date DESC
