WITH documents AS (
    SELECT response_id, json_extract(doc, '$.cik') AS given_cik,
           regexp_replace(doc, '"val"\s*:\s*(-?[0-9][-+.0-9eE]*)', '"digits":"\1"', 'g') AS doc
    FROM @fact_bodies
    WHERE accepted
)
SELECT response_id, @json_integer(given_cik) AS cik,
       json_extract_string(doc, '$.entityName') AS entity_name,
       @dollar_values(Revenues) AS revenues,
       @dollar_values(CostOfRevenue) AS cost_of_revenue,
       @dollar_values(NetIncomeLoss) AS net_income,
       @dollar_values(NetCashProvidedByUsedInOperatingActivities) AS operating_cash,
       @dollar_values(AcceleratedShareRepurchaseProgramAdjustment) AS repurchase_adjustment
FROM documents
