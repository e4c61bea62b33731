-- Successful polls where the parsed border first appears or differs (nulls equal) from the last one.
WITH p AS (SELECT DISTINCT ON (source, poll_time) * FROM polls ORDER BY source, poll_time),
ok AS (
  SELECT source, poll_time,
         CASE WHEN regexp_matches(border_file, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
              THEN try_strptime(substr(border_file, 1, 12), '%Y%m%d%H%M') END AS border_time
  FROM p WHERE status_code = 200),
l AS (
  SELECT *, lag(border_time) OVER w AS prev, lag(poll_time) OVER w AS prev_poll
  FROM ok WINDOW w AS (PARTITION BY source ORDER BY poll_time))
SELECT source, poll_time, border_time FROM l
WHERE prev_poll IS NULL OR border_time IS DISTINCT FROM prev
