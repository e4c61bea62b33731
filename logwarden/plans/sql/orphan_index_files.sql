-- Index files with no same-stem .lgp of the same source.
SELECT i.source, i.name, i.path
FROM log_files i
WHERE i.name LIKE '%lgx'
  AND NOT EXISTS (SELECT 1 FROM log_files d
                  WHERE d.source = i.source
                    AND d.name = substr(i.name, 1, length(i.name) - 4) || '.lgp')
