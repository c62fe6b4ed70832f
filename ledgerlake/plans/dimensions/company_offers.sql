SELECT struct_pack(cik) AS k, struct_pack(company_name := entity_name) AS v, processing_date AS day
FROM $1
WHERE @fact_error_reason IS NULL
