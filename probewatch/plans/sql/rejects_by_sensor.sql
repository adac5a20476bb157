SELECT sender AS sensor_id, reject_reason, count(*) AS rejected,
    count(*) / sum(count(*)) OVER (PARTITION BY sender) AS rejected_share,
    min(arrived_at) AS first_at, max(arrived_at) AS last_at
FROM (
    SELECT if(kinds['sensor_id'] = 'string', sensor_id, NULL) AS sender, reject_reason, arrived_at
    FROM parsed_messages WHERE topic = 'device'
)
GROUP BY sender, reject_reason QUALIFY reject_reason IS NOT NULL
