-- Per source, user and login identity over distinct login rows: first and last use, logins.
SELECT source, user_name, data AS identity, min(event_time) AS first_seen,
       max(event_time) AS last_seen, count(*) AS logins
FROM (SELECT DISTINCT * FROM event_log
      WHERE event = 'Сеанс.Аутентификация' AND length(data) > 0)
GROUP BY 1, 2, 3
