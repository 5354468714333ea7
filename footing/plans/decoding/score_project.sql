SELECT customer, score FROM score_events
