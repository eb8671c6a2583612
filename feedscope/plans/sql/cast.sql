-- Likes and views per date.
SELECT CAST(event_time AS DATE) AS date, count(*) FILTER (WHERE action = 'like')::BIGINT AS likes,
       count(*) FILTER (WHERE action = 'view')::BIGINT AS views
FROM feed_actions GROUP BY 1
