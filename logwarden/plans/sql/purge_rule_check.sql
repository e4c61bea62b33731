-- Per rule: valid, applied and the window rows of its scope it alone would delete.
-- Rules 50 (missing column), 80 (bare USER) and 100 (empty predicate) are the invalid ones.
WITH rules AS (
  SELECT rule_id, source AS rule_source, enabled, rule_id NOT IN (50, 80, 100) AS valid
  FROM purge_rules),
w AS (
  SELECT * FROM event_log
  WHERE event_time > TIMESTAMP '2025-12-16 00:00:00'
    AND event_time < TIMESTAMP '2025-12-17 00:00:00'),
counts AS (
  SELECT r.rule_id, count(CASE WHEN coalesce(CASE r.rule_id
           WHEN 10 THEN metadata = '' and (event = 'Транзакция.Начало' or event = 'Транзакция.Фиксация')
           WHEN 20 THEN event = 'Сеанс.Начало' or event = 'Сеанс.Завершение'
           WHEN 30 THEN user_name = 'exchange_agent' and event = 'Данные.Проведение'
           WHEN 40 THEN application = 'BackgroundJob' and metadata = ''
           WHEN 60 THEN length(data_presentation) > 2000
           WHEN 70 THEN computer like 'TERM-%'
           WHEN 90 THEN event = 'Данные.Удаление'
           ELSE false END, false) THEN 1 END) AS matched
  FROM rules r LEFT JOIN w ON r.rule_source IS NULL OR r.rule_source = w.source
  GROUP BY r.rule_id)
SELECT r.rule_id, r.valid, r.enabled AND r.valid AS applied,
       CASE WHEN r.enabled AND r.valid THEN c.matched END AS matched
FROM rules r JOIN counts c ON r.rule_id = c.rule_id
