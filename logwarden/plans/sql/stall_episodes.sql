-- Each maximal run of unchanged successful polls: the changing poll before it, its last poll,
-- its length and whether a changing poll follows.
WITH p AS (SELECT DISTINCT ON (source, poll_time) * FROM polls ORDER BY source, poll_time),
ok AS (SELECT * FROM p WHERE status_code = 200),
c AS (
  SELECT source, poll_time,
         (lag(poll_time) OVER w IS NULL OR watermark IS DISTINCT FROM lag(watermark) OVER w) AS change
  FROM ok WINDOW w AS (PARTITION BY source ORDER BY poll_time)),
r AS (
  SELECT *, sum(CASE WHEN change THEN 1 ELSE 0 END) OVER (PARTITION BY source ORDER BY poll_time
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM c),
runs AS (
  SELECT source, run_id, min(poll_time) AS start_time, max(poll_time) AS end_time,
         count(*) - 1 AS polls
  FROM r GROUP BY 1, 2),
last AS (SELECT source, max(run_id) AS last_run FROM runs GROUP BY source)
SELECT runs.source, start_time, end_time, polls, run_id < last_run AS resumed
FROM runs JOIN last ON runs.source = last.source
WHERE polls >= 1
