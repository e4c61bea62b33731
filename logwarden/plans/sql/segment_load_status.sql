-- For each valid data segment on disk: rows loaded from it and whether it is loaded, ahead or missing.
WITH b AS (
  SELECT source, try_strptime(substr(max(file_name), 1, 12), '%Y%m%d%H%M') AS border_time
  FROM event_log
  WHERE regexp_matches(file_name, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
    AND try_strptime(substr(file_name, 1, 12), '%Y%m%d%H%M') IS NOT NULL
  GROUP BY source),
loaded AS (SELECT source, file_name, count(*) AS n FROM event_log GROUP BY 1, 2),
segs AS (
  SELECT source, name, try_strptime(substr(name, 1, 12), '%Y%m%d%H%M') AS segment_time, length
  FROM log_files
  WHERE name LIKE '%lgp' AND regexp_matches(name, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
    AND try_strptime(substr(name, 1, 12), '%Y%m%d%H%M') IS NOT NULL)
SELECT s.source, s.name, s.segment_time, s.length, coalesce(l.n, 0) AS log_rows,
       CASE WHEN coalesce(l.n, 0) > 0 THEN 'loaded'
            WHEN b.border_time IS NULL OR s.segment_time > b.border_time THEN 'ahead'
            ELSE 'missing' END AS state
FROM segs s
LEFT JOIN loaded l ON s.source = l.source AND s.name = l.file_name
LEFT JOIN b ON s.source = b.source
