WITH ev AS (SELECT DISTINCT * FROM app_clickstream)
SELECT c.client_id, c.full_name, COUNT(*) AS app_events_count
FROM ev JOIN bank_clients c ON ev.client_id = c.client_id
GROUP BY c.client_id, c.full_name
ORDER BY app_events_count DESC, c.client_id ASC LIMIT 20
