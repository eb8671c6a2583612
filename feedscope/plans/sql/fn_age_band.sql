-- Each distinct raw age with its band under both cut-point sets.
SELECT DISTINCT age,
       CASE WHEN age >= 60 THEN 'old' WHEN age >= 20 THEN 'adult' ELSE 'young' END AS band,
       CASE WHEN age >= 66 THEN 'old' WHEN age >= 20 THEN 'adult' ELSE 'young' END AS band_over_65
FROM feed_actions
