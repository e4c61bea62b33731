-- Per source and login identity over distinct history rows: changes, user names, last change.
SELECT source, user_ad, count(*) AS changes, count(DISTINCT user_name) AS users,
       max(event_time) AS last_time
FROM (SELECT DISTINCT * FROM history)
GROUP BY 1, 2
