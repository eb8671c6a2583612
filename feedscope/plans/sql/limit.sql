-- The five users with the most views, ties broken by user id.
SELECT user_id, count_if(action = 'like')::BIGINT AS likes, count_if(action = 'view')::BIGINT AS views
FROM feed_actions GROUP BY user_id ORDER BY views DESC, user_id LIMIT 5
