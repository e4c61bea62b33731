-- Neighbouring segment times further apart than the source's most common step.
WITH t AS (
  SELECT DISTINCT source, try_strptime(substr(name, 1, 12), '%Y%m%d%H%M') AS t
  FROM log_files
  WHERE name LIKE '%lgp' AND regexp_matches(name, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
    AND try_strptime(substr(name, 1, 12), '%Y%m%d%H%M') IS NOT NULL),
pairs AS (
  SELECT source, t AS after_time, lead(t) OVER (PARTITION BY source ORDER BY t) AS before_time
  FROM t),
gaps AS (
  SELECT source, after_time, before_time, date_diff('second', after_time, before_time) AS gap_s
  FROM pairs WHERE before_time IS NOT NULL),
freq AS (SELECT source, gap_s, count(*) AS n FROM gaps GROUP BY 1, 2),
step AS (SELECT source, first(gap_s ORDER BY n DESC, gap_s ASC) AS step FROM freq GROUP BY source)
SELECT g.source, g.after_time, g.before_time, g.gap_s
FROM gaps g JOIN step s ON g.source = s.source
WHERE g.gap_s > s.step
