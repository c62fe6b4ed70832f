CASE WHEN symbol IS NULL THEN 'symbol col is NULL'
     WHEN trade_date IS NULL THEN 'date is NULL'
     WHEN open_price IS NULL THEN 'open is NULL'
     WHEN high_price IS NULL THEN 'high is NULL'
     WHEN low_price IS NULL THEN 'low is NULL'
     WHEN close_price IS NULL THEN 'close is NULL'
     WHEN volume IS NULL THEN 'volume is NULL' END
