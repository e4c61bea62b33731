-- Sources with any log row on 2025-12-16, with that date.
SELECT DISTINCT source, DATE '2025-12-16' AS day
FROM event_log
WHERE event_time >= TIMESTAMP '2025-12-16 00:00:00'
  AND event_time < TIMESTAMP '2025-12-17 00:00:00'
