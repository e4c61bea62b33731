-- Per source, the ten users with the most changes on 2025-12-16 (ties by name).
WITH counts AS (
  SELECT source, user_name, count(*) AS changes FROM event_log
  WHERE event_time >= TIMESTAMP '2025-12-16 00:00:00'
    AND event_time < TIMESTAMP '2025-12-17 00:00:00'
    AND event = 'Данные.Изменение' AND length(data_presentation) > 0
  GROUP BY source, user_name),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY changes DESC, user_name ASC) AS INT) AS rank
  FROM counts)
SELECT source, rank, user_name, changes FROM ranked WHERE rank <= 10
