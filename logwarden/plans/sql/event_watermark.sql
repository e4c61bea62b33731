-- Per source: the latest event time loaded.
SELECT source, max(event_time) AS watermark FROM event_log GROUP BY source
