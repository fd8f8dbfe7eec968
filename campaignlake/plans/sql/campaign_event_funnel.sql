WITH ev AS (SELECT DISTINCT * FROM mailing_events),
rows AS (
  SELECT ca.campaign_id, ca.campaign_name, ca.status AS campaign_status, co.client_offer_id, co.offer_status, e.event_type
  FROM campaigns ca
  LEFT JOIN client_offers co ON ca.campaign_id = co.campaign_id
  LEFT JOIN ev e ON co.client_offer_id = e.client_offer_id),
j AS (
  SELECT campaign_id, campaign_name, campaign_status,
    CAST(COUNT(client_offer_id) AS BIGINT) AS total_client_offers,
    CAST(COUNT(*) FILTER (WHERE offer_status = 'sent') AS BIGINT) AS sent_count,
    CAST(COUNT(*) FILTER (WHERE event_type = 'delivered') AS BIGINT) AS delivered_count,
    CAST(COUNT(*) FILTER (WHERE event_type = 'opened') AS BIGINT) AS opened_count,
    CAST(COUNT(*) FILTER (WHERE event_type = 'clicked') AS BIGINT) AS clicked_count,
    CAST(COUNT(*) FILTER (WHERE offer_status = 'accepted') AS BIGINT) AS accepted_count,
    CAST(COUNT(*) FILTER (WHERE event_type = 'failed') AS BIGINT) AS failed_count
  FROM rows GROUP BY campaign_id, campaign_name, campaign_status)
SELECT *,
  CASE WHEN sent_count > 0 THEN delivered_count / sent_count ELSE 0.0 END AS delivery_rate,
  CASE WHEN delivered_count > 0 THEN opened_count / delivered_count ELSE 0.0 END AS open_rate,
  CASE WHEN opened_count > 0 THEN clicked_count / opened_count ELSE 0.0 END AS click_rate,
  CASE WHEN sent_count > 0 THEN accepted_count / sent_count ELSE 0.0 END AS conversion_rate
FROM j
