SELECT response_id, cik, entity_name, label, val, period_start
FROM @document_observations
WHERE fact_name = 'AcceleratedShareRepurchaseProgramAdjustment' AND unit_name = 'USD'
