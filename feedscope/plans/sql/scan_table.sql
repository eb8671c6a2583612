-- The feed log as stored.
SELECT * FROM feed_actions
