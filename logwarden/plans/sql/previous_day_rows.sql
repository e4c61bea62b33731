-- Every log row of 2025-12-16 (the day before as_of 2025-12-17 12:00:00), any event.
SELECT *
FROM event_log
WHERE event_time >= TIMESTAMP '2025-12-16 00:00:00'
  AND event_time < TIMESTAMP '2025-12-17 00:00:00'
