-- Every listed file with its name's time, or 3999-12-31 when the name is not a valid segment name.
SELECT path, source, name,
       CASE WHEN regexp_matches(name, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
                 AND try_strptime(substr(name, 1, 12), '%Y%m%d%H%M') IS NOT NULL
            THEN try_strptime(substr(name, 1, 12), '%Y%m%d%H%M')
            ELSE TIMESTAMP '3999-12-31 00:00:00' END AS segment_time
FROM log_files
