-- Likes and views per user and that day's labels on 2023-01-31 (old above 65).
SELECT user_id,
       CASE WHEN gender = 0 THEN 'female' ELSE 'male' END AS gender,
       CASE WHEN age > 65 THEN 'old' WHEN age >= 20 THEN 'adult' ELSE 'young' END AS age,
       os,
       count(*) FILTER (WHERE action = 'like')::BIGINT AS likes,
       count(*) FILTER (WHERE action = 'view')::BIGINT AS views
FROM feed_actions WHERE CAST(event_time AS DATE) = DATE '2023-01-31'
GROUP BY ALL
