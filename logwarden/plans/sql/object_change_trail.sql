-- Per source and audited object over distinct history rows: changes, users, first and last
-- change, and the user of the latest change (smallest name on ties).
SELECT source, data_presentation, count(*) AS changes, count(DISTINCT user_name) AS users,
       min(event_time) AS first_time, max(event_time) AS last_time,
       first(user_name ORDER BY event_time DESC, user_name ASC) AS last_user
FROM (SELECT DISTINCT * FROM history)
GROUP BY 1, 2
