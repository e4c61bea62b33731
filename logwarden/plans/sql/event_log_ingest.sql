-- The stored log: every input row, repeats kept, plus its event date.
SELECT *, CAST(event_time AS DATE) AS event_date FROM event_log
