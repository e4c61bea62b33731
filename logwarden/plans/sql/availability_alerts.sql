-- PROBLEM when a source's reply stops succeeding, OK when it succeeds again (start healthy).
WITH p AS (SELECT DISTINCT ON (source, poll_time) * FROM polls ORDER BY source, poll_time),
f AS (
  SELECT *, status_code = 200 AS ok,
         coalesce(lag(status_code = 200) OVER (PARTITION BY source ORDER BY poll_time), true) AS prev_ok
  FROM p)
SELECT source, poll_time, 'availability' AS kind,
       CASE WHEN ok THEN 'OK' ELSE 'PROBLEM' END AS level, CAST(NULL AS BIGINT) AS stalled_s,
       CASE WHEN ok THEN 'OK ' || source || ': the log store answers again with status ' || status_code
            ELSE 'PROBLEM ' || source || ': the log store answered with status ' || status_code END AS text
FROM f WHERE ok <> prev_ok
