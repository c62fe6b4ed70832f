SELECT processing_date,
       json_extract_string(doc, '$.cik') AS cik,
       json_extract_string(doc, '$.name') AS company_name,
       json_extract_string(doc, '$.entityType') AS entity_type,
       json_extract_string(doc, '$.reviewDesk') AS review_desk,
       coalesce(json_array_length(doc, '$.filings.recent.accessionNumber'), 0)::BIGINT AS n_filings
FROM @filing_bodies
WHERE accepted
