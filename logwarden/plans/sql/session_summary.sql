-- Per source and session over distinct rows: span, events, users and change rows.
SELECT source, "session", min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS events, count(DISTINCT user_name) AS users,
       count(CASE WHEN event = 'Данные.Изменение' THEN 1 END) AS changes
FROM (SELECT DISTINCT * FROM event_log)
GROUP BY 1, 2
