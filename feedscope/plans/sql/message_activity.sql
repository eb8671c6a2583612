-- Messages sent and received per user on 2023-01-31, with distinct partners.
WITH m AS (SELECT * FROM message_actions WHERE CAST(event_time AS DATE) = DATE '2023-01-31'),
s AS (SELECT user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent FROM m GROUP BY user_id),
r AS (SELECT receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received FROM m GROUP BY receiver_id)
SELECT coalesce(s.user_id, r.user_id) AS user_id,
       coalesce(messages_sent, 0)::BIGINT AS messages_sent, coalesce(users_sent, 0)::BIGINT AS users_sent,
       coalesce(messages_received, 0)::BIGINT AS messages_received, coalesce(users_received, 0)::BIGINT AS users_received
FROM s FULL JOIN r ON s.user_id = r.user_id
