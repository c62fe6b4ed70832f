SELECT struct_pack(cik := @cik_number(cik), ticker) AS k, struct_pack(exchange_name) AS v,
       processing_date AS day
FROM $1
WHERE @cik_number(cik) IS NOT NULL AND ticker IS NOT NULL
