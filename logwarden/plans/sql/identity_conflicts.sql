-- Users with two or more distinct login identities, with the identities sorted.
SELECT source, user_name, count(*) AS identities, list_sort(list(data)) AS logins
FROM (SELECT DISTINCT source, user_name, data FROM event_log
      WHERE event = 'Сеанс.Аутентификация' AND length(data) > 0)
GROUP BY 1, 2
HAVING count(*) >= 2
