SELECT message_id, reject_reason IS NULL AS forwarded, reject_reason
FROM parsed_messages WHERE topic = 'device'
