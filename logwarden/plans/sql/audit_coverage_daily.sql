-- Per source and day up to 2025-12-16: distinct auditable changes (source, id, event_time),
-- how many the history holds, and whether the day is complete, partial or missing.
WITH changes AS (
  SELECT DISTINCT source, id, event_time, CAST(event_time AS DATE) AS day FROM event_log
  WHERE event = 'Данные.Изменение' AND length(data_presentation) > 0
    AND CAST(event_time AS DATE) <= DATE '2025-12-16'),
held AS (SELECT DISTINCT source, id, event_time FROM history),
counts AS (
  SELECT c.source, c.day, count(*) AS changes, count(h.id) AS audited
  FROM changes c LEFT JOIN held h
    ON c.source = h.source AND c.id = h.id AND c.event_time = h.event_time
  GROUP BY 1, 2)
SELECT source, day, changes, audited, changes - audited AS unaudited,
       CASE WHEN audited = changes THEN 'complete' WHEN audited = 0 THEN 'missing'
            ELSE 'partial' END AS status
FROM counts
