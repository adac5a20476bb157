SELECT * FROM message_outcomes
