-- Message rows with their event date.
SELECT user_id, receiver_id, event_time, CAST(event_time AS DATE) AS event_date FROM message_actions
