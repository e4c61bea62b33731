SELECT c.source, c.id, c.event_time, c.user_name, c.data_presentation,
       coalesce(l.data, '') AS user_ad, l.event_time AS login_time
FROM (SELECT * FROM event_log WHERE event = 'Данные.Изменение' AND data_presentation <> '') c
LEFT JOIN LATERAL (
    SELECT a.data, a.event_time
    FROM event_log a
    WHERE a.event = 'Сеанс.Аутентификация' AND a.data <> ''
      AND a.source = c.source AND a.user_name = c.user_name
      AND a.event_time <= c.event_time
      AND a.event_time >= date_trunc('day', c.event_time) - INTERVAL 1 DAY
    ORDER BY a.event_time DESC, a.id DESC, a.data DESC
    LIMIT 1
) l ON true
