-- The audited day's changes, one row per login identity of the same source and user, '' if none.
WITH changes AS (
  SELECT * FROM event_log
  WHERE event_time >= TIMESTAMP '2025-12-16 00:00:00'
    AND event_time < TIMESTAMP '2025-12-17 00:00:00'
    AND event = 'Данные.Изменение' AND length(data_presentation) > 0),
ids AS (
  SELECT DISTINCT source, user_name, data AS user_ad FROM event_log
  WHERE event_time >= TIMESTAMP '2025-12-15 00:00:00'
    AND event_time < TIMESTAMP '2025-12-17 00:00:00'
    AND event = 'Сеанс.Аутентификация' AND length(data) > 0)
SELECT c.id, c.event_time, c.user_name, coalesce(i.user_ad, '') AS user_ad, c.computer,
       c.application, c."connection", c.event, c.metadata, c.data_presentation, c."session",
       c.source
FROM changes c LEFT JOIN ids i ON c.source = i.source AND c.user_name = i.user_name
