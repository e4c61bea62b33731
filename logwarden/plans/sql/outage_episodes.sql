-- Each maximal run of failed polls, with the next successful poll.
WITH p AS (SELECT DISTINCT ON (source, poll_time) * FROM polls ORDER BY source, poll_time),
f AS (
  SELECT source, poll_time, status_code = 200 AS ok,
         sum(CASE WHEN status_code = 200 THEN 1 ELSE 0 END) OVER (PARTITION BY source
             ORDER BY poll_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM p),
o AS (
  SELECT source, grp, min(poll_time) AS start_time, max(poll_time) AS end_time, count(*) AS polls
  FROM f WHERE NOT ok GROUP BY 1, 2)
SELECT o.source, o.start_time, o.end_time, o.polls,
       (SELECT min(x.poll_time) FROM f x
        WHERE x.source = o.source AND x.ok AND x.poll_time > o.end_time) AS recovered_time
FROM o
