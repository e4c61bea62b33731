WITH RECURSIVE logins AS (
    SELECT DISTINCT source, user_name, lower(data) AS login FROM event_log
    WHERE event = 'Сеанс.Аутентификация' AND data <> '' AND user_name <> ''
), links AS (
    SELECT DISTINCT a.login AS x, b.login AS y FROM logins a JOIN logins b USING (source, user_name)
), reached AS (
    SELECT x, y FROM links
    UNION
    SELECT r.x, l.y FROM reached r JOIN links l ON r.y = l.x
), persons AS (
    SELECT x AS login, min(y) AS person FROM reached GROUP BY x
), sizes AS (
    SELECT person, count(DISTINCT (source, user_name)) AS users, count(DISTINCT login) AS logins
    FROM logins JOIN persons USING (login) GROUP BY person
)
SELECT DISTINCT source, user_name, person, users, logins
FROM logins JOIN persons USING (login) JOIN sizes USING (person)
