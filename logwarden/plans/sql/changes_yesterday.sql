-- Data changes of 2025-12-16 that name a changed object, every column, repeats kept.
SELECT *
FROM event_log
WHERE event_time >= TIMESTAMP '2025-12-16 00:00:00'
  AND event_time < TIMESTAMP '2025-12-17 00:00:00'
  AND event = 'Данные.Изменение'
  AND length(data_presentation) > 0
