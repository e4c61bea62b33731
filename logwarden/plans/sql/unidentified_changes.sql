-- Per (source, user): changes of 2025-12-16 for which the user has no login identity.
WITH changes AS (
  SELECT * FROM event_log
  WHERE event_time >= TIMESTAMP '2025-12-16 00:00:00'
    AND event_time < TIMESTAMP '2025-12-17 00:00:00'
    AND event = 'Данные.Изменение' AND length(data_presentation) > 0),
ids AS (
  SELECT DISTINCT source, user_name FROM event_log
  WHERE event_time >= TIMESTAMP '2025-12-15 00:00:00'
    AND event_time < TIMESTAMP '2025-12-17 00:00:00'
    AND event = 'Сеанс.Аутентификация' AND length(data) > 0)
SELECT c.source, c.user_name, count(*) AS changes
FROM changes c ANTI JOIN ids i ON c.source = i.source AND c.user_name = i.user_name
GROUP BY c.source, c.user_name
