WITH ev AS (SELECT DISTINCT * FROM mailing_events),
rows AS (
  SELECT co.channel, COALESCE(e.error_code, 'NO_ERROR_CODE') AS error_code,
    (e.event_type = 'failed' OR e.delivery_status_id IS NULL OR e.delivery_status_id <> 1) AS failed
  FROM ev e JOIN client_offers co ON e.client_offer_id = co.client_offer_id),
g AS (
  SELECT channel, error_code, COUNT(*) AS total_events, COUNT(*) FILTER (WHERE failed) AS failed_events
  FROM rows GROUP BY channel, error_code)
SELECT channel, error_code, total_events, failed_events, CAST(failed_events AS DOUBLE) / total_events * 100 AS failure_rate
FROM g WHERE total_events >= 10 AND CAST(failed_events AS DOUBLE) / total_events * 100 > 10
