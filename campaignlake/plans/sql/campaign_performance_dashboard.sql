WITH flags AS (
  SELECT client_offer_id,
    MAX(CASE WHEN event_type = 'sent' THEN 1 ELSE 0 END) AS s,
    MAX(CASE WHEN event_type = 'delivered' THEN 1 ELSE 0 END) AS d,
    MAX(CASE WHEN event_type = 'opened' THEN 1 ELSE 0 END) AS o,
    MAX(CASE WHEN event_type = 'clicked' THEN 1 ELSE 0 END) AS c,
    MAX(CASE WHEN event_type = 'failed' OR delivery_status_id IN (2, 3, 4, 5) THEN 1 ELSE 0 END) AS f
  FROM mailing_events GROUP BY client_offer_id),
per AS (
  SELECT co.campaign_id, COUNT(*) AS total,
    SUM(COALESCE(fl.s, 0)) AS s, SUM(COALESCE(fl.d, 0)) AS d, SUM(COALESCE(fl.o, 0)) AS o, SUM(COALESCE(fl.c, 0)) AS c,
    COUNT(*) FILTER (WHERE co.offer_status = 'accepted') AS a, SUM(COALESCE(fl.f, 0)) AS f
  FROM client_offers co LEFT JOIN flags fl ON co.client_offer_id = fl.client_offer_id GROUP BY co.campaign_id),
j AS (
  SELECT ca.campaign_id, ca.campaign_name, ca.status AS campaign_status,
    CAST(COALESCE(p.total, 0) AS BIGINT) AS total_client_offers, CAST(COALESCE(p.s, 0) AS BIGINT) AS sent_count,
    CAST(COALESCE(p.d, 0) AS BIGINT) AS delivered_count, CAST(COALESCE(p.o, 0) AS BIGINT) AS opened_count,
    CAST(COALESCE(p.c, 0) AS BIGINT) AS clicked_count, CAST(COALESCE(p.a, 0) AS BIGINT) AS accepted_count,
    CAST(COALESCE(p.f, 0) AS BIGINT) AS failed_count
  FROM campaigns ca LEFT JOIN per p ON ca.campaign_id = p.campaign_id)
SELECT *,
  CASE WHEN sent_count > 0 THEN delivered_count / sent_count ELSE 0.0 END AS delivery_rate,
  CASE WHEN delivered_count > 0 THEN opened_count / delivered_count ELSE 0.0 END AS open_rate,
  CASE WHEN opened_count > 0 THEN clicked_count / opened_count ELSE 0.0 END AS click_rate,
  CASE WHEN sent_count > 0 THEN accepted_count / sent_count ELSE 0.0 END AS conversion_rate
FROM j
