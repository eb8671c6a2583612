-- Messages per sender and date.
SELECT CAST(event_time AS DATE) AS event_date, user_id, count(*)::BIGINT AS messages FROM message_actions GROUP BY 1, 2
