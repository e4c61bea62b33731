-- History rows of 2025-12-16.
SELECT * FROM history
WHERE event_time >= TIMESTAMP '2025-12-16 00:00:00'
  AND event_time < TIMESTAMP '2025-12-17 00:00:00'
