-- Each distinct raw gender code in both logs with its label.
SELECT DISTINCT gender, CASE WHEN gender = 0 THEN 'female' ELSE 'male' END AS label
FROM (SELECT gender FROM feed_actions UNION ALL SELECT gender FROM message_actions)
