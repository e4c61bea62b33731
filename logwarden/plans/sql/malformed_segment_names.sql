-- Files named like segments (ending lgp or lgx) whose names are not valid segment names.
SELECT path, source, name, length
FROM log_files
WHERE (name LIKE '%lgp' OR name LIKE '%lgx')
  AND NOT (regexp_matches(name, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
           AND try_strptime(substr(name, 1, 12), '%Y%m%d%H%M') IS NOT NULL)
