WITH base AS (
WITH seg AS (
  SELECT client_id, segment_name FROM client_segments
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC NULLS LAST, segment_id DESC) = 1)
SELECT co.client_offer_id, co.client_id, co.offer_id, co.offer_status, co.channel, c.full_name,
  s.segment_name AS client_segment, o.offer_name, p.product_type
FROM client_offers co
JOIN bank_clients c ON co.client_id = c.client_id AND c.is_active
JOIN offers o ON co.offer_id = o.offer_id AND o.is_active
LEFT JOIN products p ON o.product_id = p.product_id
LEFT JOIN seg s ON co.client_id = s.client_id
WHERE co.offer_status IS NULL OR co.offer_status NOT IN ('expired', 'rejected')
)
SELECT client_segment, COUNT(DISTINCT client_id) AS clients_count FROM base WHERE client_segment IS NOT NULL GROUP BY client_segment ORDER BY clients_count DESC
