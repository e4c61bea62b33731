-- Per source and day: polls, failed polls and the share that succeeded.
WITH p AS (SELECT DISTINCT ON (source, poll_time) * FROM polls ORDER BY source, poll_time)
SELECT source, CAST(poll_time AS DATE) AS day, count(*) AS polls,
       count(CASE WHEN status_code <> 200 THEN 1 END) AS failed,
       (count(*) - count(CASE WHEN status_code <> 200 THEN 1 END)) / count(*) AS availability
FROM p GROUP BY 1, 2
