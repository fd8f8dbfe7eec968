WITH tx AS (SELECT DISTINCT * FROM account_transactions),
turnover AS (
  SELECT cp.client_id, SUM(t.amount) AS t90
  FROM tx t JOIN client_products cp ON t.client_product_id = cp.client_product_id
  WHERE t.status = 'successful' AND CAST(t.transaction_date AS DATE) >= {as_of} - 90
  GROUP BY cp.client_id),
hold AS (
  SELECT client_id, COUNT(*) FILTER (WHERE status = 'active') AS n_active
  FROM client_products GROUP BY client_id),
app AS (
  SELECT client_id, COUNT(*) AS n30 FROM (SELECT DISTINCT * FROM app_clickstream) e
  WHERE CAST(event_time AS DATE) >= {as_of} - 30 GROUP BY client_id),
resp AS (
  SELECT client_id, COUNT(*) FILTER (WHERE offer_status = 'accepted') AS acc,
         COUNT(*) FILTER (WHERE offer_status = 'rejected') AS rej
  FROM client_offers GROUP BY client_id),
seg AS (
  SELECT client_id, segment_name FROM client_segments
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC NULLS LAST, segment_id DESC) = 1),
con AS (
  SELECT client_id, preferred_channel FROM client_contacts
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC NULLS LAST, contact_id DESC) = 1),
base AS (
  SELECT c.client_id, c.person_code, c.full_name,
         COALESCE(s.segment_name, 'unclassified') AS segment_name,
         COALESCE(k.preferred_channel, 'email') AS preferred_channel,
         CAST(COALESCE(h.n_active, 0) AS BIGINT) AS active_products_count,
         CAST(COALESCE(t.t90, 0) AS DOUBLE) AS total_amount_90d,
         CAST(COALESCE(a.n30, 0) AS BIGINT) AS app_events_30d,
         CAST(COALESCE(r.acc, 0) AS BIGINT) AS accepted_offers_count,
         CAST(COALESCE(r.rej, 0) AS BIGINT) AS rejected_offers_count
  FROM bank_clients c
  LEFT JOIN turnover t ON c.client_id = t.client_id
  LEFT JOIN hold h ON c.client_id = h.client_id
  LEFT JOIN app a ON c.client_id = a.client_id
  LEFT JOIN resp r ON c.client_id = r.client_id
  LEFT JOIN seg s ON c.client_id = s.client_id
  LEFT JOIN con k ON c.client_id = k.client_id
  WHERE c.is_active)
SELECT *, CAST(
  (CASE WHEN total_amount_90d >= 200000 THEN 3 WHEN total_amount_90d >= 80000 THEN 2 ELSE 1 END)
  + (CASE WHEN active_products_count >= 4 THEN 2 WHEN active_products_count >= 2 THEN 1 ELSE 0 END)
  + (CASE WHEN app_events_30d >= 20 THEN 2 WHEN app_events_30d >= 8 THEN 1 ELSE 0 END)
  + (CASE WHEN accepted_offers_count > rejected_offers_count THEN 1 ELSE 0 END) AS INTEGER) AS final_score
FROM base
