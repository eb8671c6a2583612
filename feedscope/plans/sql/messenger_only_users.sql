-- Senders never seen as a feed user.
SELECT DISTINCT user_id FROM message_actions
WHERE user_id NOT IN (SELECT user_id FROM feed_actions)
