-- Every listing of every well-shaped directory page.
WITH elements AS (
    SELECT response_id, request_key, processing_date,
           json_extract_string(doc, '$.fields[*]') AS fields,
           unnest(json_extract(doc, '$.data[*]')) AS listing,
           unnest(range(json_array_length(doc, '$.data')::BIGINT)) AS position
    FROM @ticker_bodies
    WHERE accepted
), named AS (
    SELECT *, json_extract_string(listing, '$[*]') AS cells,
           cells[list_position(fields, 'cik')] AS given_cik
    FROM elements
)
SELECT response_id, request_key, processing_date, position,
       repeat('0', greatest(0, 10 - length(given_cik))) || given_cik AS cik,
       cells[list_position(fields, 'name')] AS company_name,
       cells[list_position(fields, 'ticker')] AS ticker,
       cells[list_position(fields, 'exchange')] AS exchange_name
FROM named
