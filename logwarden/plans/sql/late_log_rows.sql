-- Log rows outside the period [segment time, next segment time of the source) of their file.
WITH segs AS (
  SELECT DISTINCT source, file_name,
         try_strptime(substr(file_name, 1, 12), '%Y%m%d%H%M') AS seg_time
  FROM event_log
  WHERE regexp_matches(file_name, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
    AND try_strptime(substr(file_name, 1, 12), '%Y%m%d%H%M') IS NOT NULL),
times AS (SELECT DISTINCT source, seg_time FROM segs),
periods AS (
  SELECT source, seg_time, lead(seg_time) OVER (PARTITION BY source ORDER BY seg_time) AS seg_end
  FROM times),
rows AS (
  SELECT l.source, l.id, l.event_time, l.file_name, p.seg_time, p.seg_end
  FROM event_log l
  JOIN segs s ON l.source = s.source AND l.file_name = s.file_name
  JOIN periods p ON s.source = p.source AND s.seg_time = p.seg_time)
SELECT source, id, event_time, file_name,
       CASE WHEN event_time < seg_time THEN 'before' ELSE 'after' END AS direction,
       CASE WHEN event_time < seg_time THEN date_diff('second', event_time, seg_time)
            ELSE date_diff('second', seg_end, event_time) END AS offset_s
FROM rows
WHERE event_time < seg_time OR (seg_end IS NOT NULL AND event_time >= seg_end)
