SELECT cik, accn, fact_name, unit_name, period_start, period_end, filed, val,
       (SELECT company_id FROM dim_company c
        WHERE c.cik = r.cik AND valid_from_date <= filed AND filed < valid_to_date
        ORDER BY valid_from_date DESC, company_id DESC LIMIT 1) AS company_id,
       (SELECT max(filing_id) FROM dim_filing f
        WHERE is_current AND f.cik = r.cik AND accession_number = accn) AS filing_id
FROM @filing_reports AS r
