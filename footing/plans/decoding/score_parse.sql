SELECT partition_no, record_offset, record_time, customer, score, riskDate, risk_time
FROM score_events
