-- (source, day) up to 2025-12-16 with auditable changes in the log but no history row that day.
WITH auditable AS (
  SELECT source, CAST(event_time AS DATE) AS day, count(*) AS changes FROM event_log
  WHERE event = 'Данные.Изменение' AND length(data_presentation) > 0
    AND CAST(event_time AS DATE) <= DATE '2025-12-16'
  GROUP BY 1, 2),
covered AS (SELECT DISTINCT source, CAST(event_time AS DATE) AS day FROM history)
SELECT a.source, a.day, a.changes
FROM auditable a ANTI JOIN covered c ON a.source = c.source AND a.day = c.day
