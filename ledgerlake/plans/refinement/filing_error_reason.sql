CASE WHEN accession_number IS NULL THEN 'accessionNumber IS NULL'
     WHEN filing_date IS NULL THEN 'filingDate IS NULL'
     WHEN form IS NULL THEN 'form IS NULL'
     WHEN primary_document IS NULL THEN 'primaryDocument IS NULL'
     WHEN is_xbrl IS NULL THEN 'isXBRL IS NULL'
     WHEN is_inlinexbrl IS NULL THEN 'isInlineXBRL IS NULL' END
