SELECT response_id, processing_date,
       json_extract_string(doc, '$.sic') AS sic,
       json_extract_string(doc, '$.cik') AS cik,
       json_extract_string(doc, '$.name') AS company_name,
       json_extract_string(doc, '$.sicDescription') AS sic_description,
       json_extract_string(doc, '$.fiscalYearEnd') AS fiscal_year_end,
       json_extract_string(doc, '$.tickers[0]') AS ticker,
       json_extract_string(doc, '$.exchanges[0]') AS exchange_name
FROM @filing_bodies
WHERE accepted
