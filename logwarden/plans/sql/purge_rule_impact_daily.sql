-- Per enabled valid rule, source (within the rule's scope) and day of the whole log: rows the
-- rule's predicate is true for; days without a match are left out.  The rules table is fixed:
-- rules 50, 80 and 100 are invalid; the valid predicates are spelled out per rule id.
WITH r AS (SELECT rule_id, source AS rule_source FROM purge_rules
           WHERE enabled AND rule_id NOT IN (50, 80, 100)),
hits AS (
  SELECT r.rule_id, l.source, CAST(l.event_time AS DATE) AS event_date,
         coalesce(CASE r.rule_id
           WHEN 10 THEN metadata = '' and (event = 'Транзакция.Начало' or event = 'Транзакция.Фиксация')
           WHEN 20 THEN event = 'Сеанс.Начало' or event = 'Сеанс.Завершение'
           WHEN 30 THEN user_name = 'exchange_agent' and event = 'Данные.Проведение'
           WHEN 40 THEN application = 'BackgroundJob' and metadata = ''
           WHEN 60 THEN length(data_presentation) > 2000
           WHEN 70 THEN computer like 'TERM-%'
           WHEN 90 THEN event = 'Данные.Удаление'
           ELSE false END, false) AS hit
  FROM event_log l JOIN r ON r.rule_source IS NULL OR r.rule_source = l.source)
SELECT rule_id, source, event_date, count(*) AS matched
FROM hits WHERE hit
GROUP BY 1, 2, 3
