-- For sources whose newest segment on disk is past the border: older segments, fully loaded or not.
WITH b AS (
  SELECT source, try_strptime(substr(max(file_name), 1, 12), '%Y%m%d%H%M') AS border_time
  FROM event_log
  WHERE regexp_matches(file_name, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
    AND try_strptime(substr(file_name, 1, 12), '%Y%m%d%H%M') IS NOT NULL
  GROUP BY source),
segs AS (
  SELECT source, name, try_strptime(substr(name, 1, 12), '%Y%m%d%H%M') AS segment_time
  FROM log_files
  WHERE name LIKE '%lgp' AND regexp_matches(name, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
    AND try_strptime(substr(name, 1, 12), '%Y%m%d%H%M') IS NOT NULL),
n AS (SELECT source, max(segment_time) AS newest_time FROM segs GROUP BY source),
lag AS (SELECT n.source, b.border_time, n.newest_time FROM n JOIN b ON n.source = b.source
        WHERE n.newest_time > b.border_time)
SELECT segs.source, segs.name, segs.segment_time, segs.segment_time < lag.border_time AS fully_loaded
FROM segs JOIN lag ON segs.source = lag.source
WHERE segs.segment_time < lag.newest_time
