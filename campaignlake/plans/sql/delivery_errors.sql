WITH ev AS (SELECT DISTINCT * FROM mailing_events WHERE delivery_status_id = 2),
codes AS (SELECT regexp_replace(COALESCE(error_code, ''), '^\s+|\s+$', '', 'g') AS error_code FROM ev)
SELECT error_code, COUNT(*) AS errors_count FROM codes WHERE error_code <> '' GROUP BY error_code ORDER BY errors_count DESC
