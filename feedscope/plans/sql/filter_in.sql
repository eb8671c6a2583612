-- Feed rows of experiment groups 1 and 2.
SELECT * FROM feed_actions WHERE exp_group IN (1, 2)
