SELECT struct_pack(cik := @cik_number(cik), accession_number) AS k,
       struct_pack(form_type := form, primary_document, is_xbrl, is_inlinexbrl,
                   is_amendment := ends_with(form, '/A')::BIGINT) AS v,
       processing_date AS day
FROM $1
WHERE @cik_number(cik) IS NOT NULL AND @filing_error_reason IS NULL
