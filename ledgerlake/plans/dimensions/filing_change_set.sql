WITH snapshot AS (
    SELECT DISTINCT k, v FROM @filing_offers(filing_rows)
    WHERE day = (SELECT max(processing_date) FROM filing_rows)
), accepted AS (
    SELECT * FROM snapshot QUALIFY count(*) OVER (PARTITION BY k) = 1
), stored AS (
    SELECT k, v FROM @filing_versions WHERE is_current
), changes AS (
    SELECT 'INSERT' AS action, * FROM accepted a
    ANTI JOIN stored s ON s.k IS NOT DISTINCT FROM a.k AND s.v IS NOT DISTINCT FROM a.v
    UNION ALL
    SELECT 'UPDATE', * FROM accepted a
    SEMI JOIN stored s ON s.k IS NOT DISTINCT FROM a.k AND s.v IS DISTINCT FROM a.v
    UNION ALL
    SELECT 'DELETE', * FROM stored s ANTI JOIN snapshot a ON s.k IS NOT DISTINCT FROM a.k
)
SELECT action, CASE WHEN action <> 'INSERT' THEN k.cik || k.accession_number END AS merge_key,
       unnest(k), unnest(v)
FROM changes
