-- One profile per user from the latest event (greatest event_time, then ingested_at).
WITH rows AS (
    SELECT user_id, age, gender, os, event_time, ingested_at FROM feed_actions
    UNION ALL
    SELECT user_id, age, gender, os, event_time, ingested_at FROM message_actions
    WHERE user_id NOT IN (SELECT user_id FROM feed_actions)
),
latest AS (
    SELECT user_id, arg_max({'age': age, 'gender': gender, 'os': os, 't': event_time}, (event_time, ingested_at)) AS r
    FROM rows GROUP BY user_id
)
SELECT user_id,
       CASE WHEN r.age >= 60 THEN 'old' WHEN r.age >= 20 THEN 'adult' ELSE 'young' END AS age,
       CASE WHEN r.gender = 0 THEN 'female' ELSE 'male' END AS gender,
       r.os AS os,
       r.t AS last_seen
FROM latest
