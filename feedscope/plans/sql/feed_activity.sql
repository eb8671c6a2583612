-- Likes and views per user on 2023-01-31.
SELECT user_id, count(*) FILTER (WHERE action = 'like')::BIGINT AS likes,
       count(*) FILTER (WHERE action = 'view')::BIGINT AS views
FROM feed_actions WHERE CAST(event_time AS DATE) = DATE '2023-01-31' GROUP BY user_id
