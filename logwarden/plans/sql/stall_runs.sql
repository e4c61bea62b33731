-- Per successful poll: successful polls since the last one whose watermark changed.
WITH p AS (SELECT DISTINCT ON (source, poll_time) * FROM polls ORDER BY source, poll_time),
ok AS (SELECT * FROM p WHERE status_code = 200),
c AS (
  SELECT source, poll_time,
         (lag(poll_time) OVER w IS NULL OR watermark IS DISTINCT FROM lag(watermark) OVER w) AS change
  FROM ok WINDOW w AS (PARTITION BY source ORDER BY poll_time)),
r AS (
  SELECT *, sum(CASE WHEN change THEN 1 ELSE 0 END) OVER (PARTITION BY source ORDER BY poll_time
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM c)
SELECT source, poll_time,
       row_number() OVER (PARTITION BY source, run_id ORDER BY poll_time) - 1 AS n
FROM r
