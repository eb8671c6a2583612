-- Feed rows from 2023-01-01 to 2023-01-07 inclusive.
SELECT * FROM feed_actions WHERE CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-07'
