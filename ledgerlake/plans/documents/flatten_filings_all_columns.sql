WITH documents AS (
    SELECT response_id, json_extract_string(doc, '$.cik') AS cik,
           [coalesce(json_extract(json_extract(doc, '$.filings.recent.' || member), '$[*]'), [])
            FOR member IN ['accessionNumber', 'filingDate', 'reportDate', 'acceptanceDateTime',
                           'form', 'fileNumber', 'items', 'size', 'isXBRL', 'isInlineXBRL',
                           'primaryDocument']] AS arrays
    FROM @filing_bodies
), positions AS (
    SELECT *, unnest(range(list_max([len(a) FOR a IN arrays])))::INT AS position FROM documents
), filings AS (
    SELECT response_id, position, cik, [a[position + 1] FOR a IN arrays] AS cells,
           cells[8] AS size, cells[9] AS tagged, cells[10] AS tagged_inline
    FROM positions
)
SELECT response_id, position, cik, cells[1] ->> '$' AS accession_number,
       cells[2] ->> '$' AS filing_date, cells[3] ->> '$' AS report_date,
       cells[4] ->> '$' AS acceptance_time, cells[5] ->> '$' AS form,
       cells[6] ->> '$' AS file_number, cells[7] ->> '$' AS item_codes,
       @json_integer(size) AS size_bytes, @json_integer(tagged) AS is_xbrl,
       @json_integer(tagged_inline) AS is_inlinexbrl, cells[11] ->> '$' AS primary_document
FROM filings
