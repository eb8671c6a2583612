-- Events and distinct posts per OS and hour of the day.
SELECT os, hour(event_time) AS hour, count(*) AS events, count(DISTINCT post_id) AS posts
FROM feed_actions GROUP BY ALL
