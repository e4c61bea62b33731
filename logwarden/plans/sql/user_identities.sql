-- Distinct login identities per user seen authenticating on 2025-12-15 and 2025-12-16.
SELECT DISTINCT source, user_name, data AS user_ad
FROM event_log
WHERE event_time >= TIMESTAMP '2025-12-15 00:00:00'
  AND event_time < TIMESTAMP '2025-12-17 00:00:00'
  AND event = 'Сеанс.Аутентификация'
  AND length(data) > 0
