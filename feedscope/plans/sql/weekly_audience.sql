-- Per week: active users, those new, retained or returned, and those gone since the week before.
WITH seen AS (
    SELECT user_id, date_trunc('week', event_time)::DATE AS week FROM feed_actions
    UNION SELECT user_id, date_trunc('week', event_time)::DATE FROM message_actions
),
weeks AS (
    SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM seen
),
firsts AS (SELECT user_id, min(week) AS first_week FROM seen GROUP BY user_id)
SELECT w.week,
       (SELECT count(*) FROM seen s WHERE s.week = w.week) AS active,
       (SELECT count(*) FROM firsts f WHERE f.first_week = w.week) AS new,
       (SELECT count(*) FROM seen s JOIN seen p ON p.user_id = s.user_id AND p.week = s.week - 7 WHERE s.week = w.week) AS retained,
       (SELECT count(*) FROM seen s JOIN firsts f USING (user_id) LEFT JOIN seen p ON p.user_id = s.user_id AND p.week = s.week - 7
        WHERE s.week = w.week AND f.first_week < s.week AND p.user_id IS NULL) AS returned,
       (SELECT count(*) FROM seen p LEFT JOIN seen s ON s.user_id = p.user_id AND s.week = p.week + 7
        WHERE p.week = w.week - 7 AND s.user_id IS NULL) AS gone
FROM weeks w
