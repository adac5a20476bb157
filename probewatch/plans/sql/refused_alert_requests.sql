SELECT *, 'negative row_limit' AS reason FROM alert_requests WHERE row_limit < 0
