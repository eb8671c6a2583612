-- Feed rows of 2023-01-31.
SELECT * FROM feed_actions WHERE CAST(event_time AS DATE) = DATE '2023-01-31'
