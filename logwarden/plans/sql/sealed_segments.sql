-- Valid data segments strictly older than their source's border.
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
    AND try_strptime(substr(name, 1, 12), '%Y%m%d%H%M') IS NOT NULL)
SELECT segs.source, segs.name, segs.segment_time
FROM segs JOIN b ON segs.source = b.source
WHERE segs.segment_time < b.border_time
