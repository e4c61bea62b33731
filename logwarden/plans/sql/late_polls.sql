WITH first AS (
    SELECT source, poll_time, min(delivered_at) AS delivered_at FROM poll_deliveries GROUP BY ALL
)
SELECT f.source, f.poll_time, f.delivered_at,
       CAST(epoch(max(d.poll_time)) - epoch(f.poll_time) AS BIGINT) AS behind_s
FROM first f
JOIN poll_deliveries d ON d.source = f.source AND d.delivered_at < f.delivered_at
GROUP BY f.source, f.poll_time, f.delivered_at
HAVING max(d.poll_time) > f.poll_time
