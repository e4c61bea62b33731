-- Per source and event day: all rows and the rows retention would delete.
WITH b AS (
  SELECT source, max(file_name) AS border_file FROM event_log
  WHERE regexp_matches(file_name, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
    AND try_strptime(substr(file_name, 1, 12), '%Y%m%d%H%M') IS NOT NULL
  GROUP BY source),
c AS (
  SELECT source, border_file,
         strftime(CAST(try_strptime(substr(border_file, 1, 12), '%Y%m%d%H%M') AS DATE) - INTERVAL 20 DAY,
                  '%Y%m%d') || '230000.lgp' AS cutoff
  FROM b)
SELECT l.source, CAST(l.event_time AS DATE) AS event_date, count(*) AS rows,
       count(CASE WHEN l.file_name < c.cutoff THEN 1 END) AS expired
FROM event_log l LEFT JOIN c ON l.source = c.source
GROUP BY 1, 2
