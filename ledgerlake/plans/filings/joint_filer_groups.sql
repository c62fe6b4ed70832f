WITH RECURSIVE filings AS (
    SELECT DISTINCT cik, accession_number FROM @typed_filings
), links AS (
    SELECT DISTINCT a.cik, b.cik AS other FROM filings a JOIN filings b USING (accession_number)
), reach(cik, other) AS (
    SELECT * FROM links
    UNION
    SELECT reach.cik, links.other FROM reach JOIN links ON links.cik = reach.other
)
SELECT cik, min(other) AS group_cik, count(*) AS group_size FROM reach GROUP BY cik
