-- Log rows whose file name sorts before their source's cutoff (20 days before the border).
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
SELECT l.* FROM event_log l JOIN c ON l.source = c.source WHERE l.file_name < c.cutoff
