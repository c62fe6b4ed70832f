CASE WHEN cik IS NULL THEN 'cik IS NULL'
     WHEN entity_name IS NULL THEN 'entityName IS NULL'
     WHEN period_end IS NULL THEN 'end IS NULL'
     WHEN val IS NULL THEN 'val IS NULL'
     WHEN accn IS NULL THEN 'accn IS NULL'
     WHEN form IS NULL THEN 'form IS NULL'
     WHEN filed IS NULL THEN 'filed IS NULL' END
