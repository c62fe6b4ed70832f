WITH judged AS (
    SELECT 'daily_prices' AS source, processing_date, @price_error_reason AS error_reason,
           symbol AS entity, [trade_date::VARCHAR] AS identity, NULL::VARCHAR AS period_start
    FROM price_rows
    UNION ALL
    SELECT 'company_forms', processing_date, @filing_error_reason, @cik_number(cik)::VARCHAR,
           [accession_number], NULL
    FROM filing_rows
    UNION ALL
    SELECT 'company_facts', processing_date, @fact_error_reason, cik::VARCHAR,
           [accn, fact_name, unit_name, period_end], period_start
    FROM fact_rows
), dead_letters AS (
    SELECT *, (SELECT max(v.processing_date) FROM judged v
               WHERE v.error_reason IS NULL AND v.source = d.source AND v.entity = d.entity
                 AND v.identity = d.identity
                 AND v.period_start IS NOT DISTINCT FROM d.period_start) AS valid_on
    FROM judged d
    WHERE error_reason IS NOT NULL
)
SELECT source, processing_date, entity, error_reason,
       CASE WHEN entity IS NULL OR list_count(identity) < len(identity) THEN 'untraceable'
            WHEN valid_on >= processing_date THEN 'replaced'
            WHEN valid_on < processing_date THEN 'known_earlier'
            ELSE 'lost' END AS status,
       count(*) AS n_rows
FROM dead_letters
GROUP BY ALL
