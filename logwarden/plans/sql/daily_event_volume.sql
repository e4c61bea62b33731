-- Per source, day and exact event name: rows (repeats counted) and distinct users.
SELECT source, CAST(event_time AS DATE) AS event_date, event, count(*) AS rows,
       count(DISTINCT user_name) AS users
FROM event_log
GROUP BY 1, 2, 3
