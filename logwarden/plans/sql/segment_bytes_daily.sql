-- Per source and day of the name's time: valid segment-named files and their bytes.
SELECT source, CAST(try_strptime(substr(name, 1, 12), '%Y%m%d%H%M') AS DATE) AS day,
       count(*) AS files, sum(length) AS bytes
FROM log_files
WHERE regexp_matches(name, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
  AND try_strptime(substr(name, 1, 12), '%Y%m%d%H%M') IS NOT NULL
GROUP BY 1, 2
