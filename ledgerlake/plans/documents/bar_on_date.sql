WITH bars AS (
    SELECT *, json_extract(doc, '$."Time Series (Daily)"."2026-03-24"') AS bar,
           json_extract_string(bar, ['$."1. open"', '$."2. high"', '$."3. low"', '$."4. close"',
                                     '$."5. volume"']) AS texts
    FROM @price_bodies
    WHERE accepted
)
SELECT response_id, processing_date,
       json_extract_string(doc, '$."Meta Data"."2. Symbol"') AS symbol, texts[2] AS high_text,
       CASE WHEN json_type(bar) = 'OBJECT'
            THEN '{' || array_to_string([coalesce(t, 'null') FOR t IN texts], ', ') || '}'
       END AS bar_text
FROM bars
