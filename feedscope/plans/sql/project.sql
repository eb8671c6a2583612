-- Three columns of the feed log.
SELECT user_id, action, event_time FROM feed_actions
