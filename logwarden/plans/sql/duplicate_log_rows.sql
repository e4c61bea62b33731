-- Groups of log rows equal in all thirteen columns stored two or more times.
SELECT id, source, event_time, file_name, count(*) AS copies
FROM event_log
GROUP BY id, event_time, user_name, computer, application, "connection", event, metadata,
         data_presentation, "session", data, file_name, source
HAVING count(*) >= 2
