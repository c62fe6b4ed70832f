SELECT filing_id AS id, struct_pack(cik, accession_number) AS k,
       struct_pack(form_type, primary_document, is_xbrl, is_inlinexbrl, is_amendment) AS v,
       valid_from_date, valid_to_date, is_current
FROM dim_filing
