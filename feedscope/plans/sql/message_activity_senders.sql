-- The same day's message metrics for users who sent at least one message.
WITH m AS (SELECT * FROM message_actions WHERE CAST(event_time AS DATE) = DATE '2023-01-31'),
s AS (SELECT user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent FROM m GROUP BY user_id),
r AS (SELECT receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received FROM m GROUP BY receiver_id)
SELECT s.user_id, messages_sent::BIGINT AS messages_sent, users_sent::BIGINT AS users_sent,
       coalesce(messages_received, 0)::BIGINT AS messages_received, coalesce(users_received, 0)::BIGINT AS users_received
FROM s LEFT JOIN r ON s.user_id = r.user_id
