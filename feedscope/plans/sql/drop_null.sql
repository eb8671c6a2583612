-- Feed rows without any NULL value.
SELECT * FROM feed_actions
WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND action IS NOT NULL AND event_time IS NOT NULL
  AND gender IS NOT NULL AND age IS NOT NULL AND os IS NOT NULL AND exp_group IS NOT NULL AND ingested_at IS NOT NULL
