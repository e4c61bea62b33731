-- Listed files whose name ends in lgp, with validity and time.
WITH f AS (
  SELECT path, source, name, length,
         regexp_matches(name, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
           AND try_strptime(substr(name, 1, 12), '%Y%m%d%H%M') IS NOT NULL AS valid
  FROM log_files WHERE name LIKE '%lgp')
SELECT path, source, name, length, valid,
       CASE WHEN valid THEN try_strptime(substr(name, 1, 12), '%Y%m%d%H%M') END AS segment_time
FROM f
