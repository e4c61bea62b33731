WITH spans AS (
    SELECT source, session, min(event_time) AS first, max(event_time) AS last FROM event_log GROUP BY ALL
), days AS (
    SELECT source, first, last, CAST(unnest(generate_series(CAST(first AS DATE), CAST(last AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM spans
), moments AS (
    SELECT DISTINCT source, day, greatest(first, CAST(day AS TIMESTAMP)) AS moment FROM days
), open AS (
    SELECT m.source, m.day, m.moment, count(*) AS n
    FROM moments m JOIN days d ON d.source = m.source AND d.day = m.day AND d.first <= m.moment AND d.last >= m.moment
    GROUP BY ALL
), peaks AS (
    SELECT source, day, n AS peak, moment AS peak_time FROM open
    QUALIFY row_number() OVER (PARTITION BY source, day ORDER BY n DESC, moment) = 1
)
SELECT source, day, sessions, peak, peak_time
FROM peaks JOIN (SELECT source, day, count(*) AS sessions FROM days GROUP BY ALL) USING (source, day)
