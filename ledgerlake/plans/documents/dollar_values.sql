CASE WHEN json_type(doc, '$.facts."us-gaap".$1.units.USD') = 'ARRAY'
     THEN [TRY_CAST(json_extract_string(o, '$.digits') AS DECIMAL(38, 9))
           FOR o IN json_extract(doc, '$.facts."us-gaap".$1.units.USD[*]')] END
