WITH opened AS (SELECT DISTINCT client_offer_id FROM mailing_events WHERE event_type = 'opened'),
rows AS (
  SELECT p.product_type, co.offer_status, (op.client_offer_id IS NOT NULL) AS is_opened
  FROM client_offers co JOIN offers o ON co.offer_id = o.offer_id JOIN products p ON o.product_id = p.product_id
  LEFT JOIN opened op ON co.client_offer_id = op.client_offer_id)
SELECT product_type, COUNT(*) AS total_offers,
  COUNT(*) FILTER (WHERE is_opened) AS opened_offers,
  COUNT(*) FILTER (WHERE offer_status = 'accepted') AS accepted_offers,
  COUNT(*) FILTER (WHERE offer_status = 'rejected') AS rejected_offers,
  CAST(COUNT(*) FILTER (WHERE offer_status = 'accepted') AS DOUBLE) / COUNT(*) AS conversion_rate
FROM rows GROUP BY product_type
