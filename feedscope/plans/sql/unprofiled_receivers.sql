-- Per date: all messages, those sent to ids that never act in either log, and those ids.
WITH known AS (SELECT user_id FROM feed_actions UNION SELECT user_id FROM message_actions),
m AS (
    SELECT CAST(event_time AS DATE) AS event_date, receiver_id,
           receiver_id NOT IN (SELECT user_id FROM known) AS lost
    FROM message_actions
)
SELECT event_date, count(*)::BIGINT AS total_messages,
       count(*) FILTER (WHERE lost)::BIGINT AS unprofiled_messages,
       count(DISTINCT receiver_id) FILTER (WHERE lost)::BIGINT AS unprofiled_receivers
FROM m GROUP BY event_date
