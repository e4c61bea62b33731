-- Per source and day ahead (0 to 7): rows whose segment name sorts before the cutoff that day
-- and not before the previous day's, the cutoff being the border's date minus 20 days plus the
-- days ahead, at 23:00.  Day 0 is what the current cutoff already expires.
WITH b AS (
  SELECT source, max(file_name) AS border_file FROM event_log
  WHERE regexp_matches(file_name, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
    AND try_strptime(substr(file_name, 1, 12), '%Y%m%d%H%M') IS NOT NULL
  GROUP BY source),
base AS (
  SELECT source, CAST(try_strptime(substr(border_file, 1, 12), '%Y%m%d%H%M') AS DATE) - INTERVAL 20 DAY AS d
  FROM b),
cut AS (
  SELECT source, k AS day_ahead,
         strftime(d + k * INTERVAL 1 DAY, '%Y%m%d') || '230000.lgp' AS hi,
         CASE WHEN k = 0 THEN '' ELSE strftime(d + (k - 1) * INTERVAL 1 DAY, '%Y%m%d') || '230000.lgp' END AS lo
  FROM base, range(0, 8) t(k))
SELECT c.source, CAST(c.day_ahead AS INT) AS day_ahead, count(*) AS rows
FROM event_log l JOIN cut c ON l.source = c.source
WHERE l.file_name >= c.lo AND l.file_name < c.hi
GROUP BY 1, 2
