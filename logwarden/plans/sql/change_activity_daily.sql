-- Per source, day and user: distinct change rows and distinct non-empty changed objects.
SELECT source, CAST(event_time AS DATE) AS event_date, user_name, count(*) AS changes,
       count(DISTINCT CASE WHEN length(data_presentation) > 0 THEN data_presentation END) AS objects
FROM (SELECT DISTINCT * FROM event_log WHERE event = 'Данные.Изменение')
GROUP BY 1, 2, 3
