-- Per source of the log: is 2025-12-16 still open, i.e. has the history no row of that day?
SELECT s.source, DATE '2025-12-16' AS day,
       NOT EXISTS (SELECT 1 FROM history h
                   WHERE h.source = s.source
                     AND h.event_time >= TIMESTAMP '2025-12-16 00:00:00'
                     AND h.event_time < TIMESTAMP '2025-12-17 00:00:00') AS open
FROM (SELECT DISTINCT source FROM event_log) s
