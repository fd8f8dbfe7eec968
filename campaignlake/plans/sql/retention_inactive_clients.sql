WITH last_tx AS (
  SELECT cp.client_id, MAX(CAST(t.transaction_date AS DATE)) AS d
  FROM account_transactions t JOIN client_products cp ON t.client_product_id = cp.client_product_id GROUP BY cp.client_id),
last_app AS (SELECT client_id, MAX(CAST(event_time AS DATE)) AS d FROM app_clickstream GROUP BY client_id),
act AS (
  SELECT c.client_id, c.full_name, lt.d AS last_transaction_date, la.d AS last_app_event_date,
    GREATEST(COALESCE(lt.d, {as_of} - 9999), COALESCE(la.d, {as_of} - 9999)) AS last_activity_date
  FROM bank_clients c LEFT JOIN last_tx lt ON c.client_id = lt.client_id LEFT JOIN last_app la ON c.client_id = la.client_id
  WHERE c.is_active),
hold AS (
  SELECT cp.client_id, p.product_name, p.product_type FROM client_products cp LEFT JOIN products p ON cp.product_id = p.product_id
  WHERE cp.status = 'active'
  QUALIFY row_number() OVER (PARTITION BY cp.client_id
    ORDER BY COALESCE(cp.last_activity_date, cp.open_date) DESC NULLS LAST, cp.client_product_id DESC) = 1),
offer AS (
  SELECT offer_id, offer_name FROM offers WHERE is_active AND lower(offer_name) LIKE '%retention%'
  ORDER BY offer_id LIMIT 1)
SELECT a.client_id, a.full_name, a.last_transaction_date, a.last_app_event_date, CAST(a.last_activity_date AS DATE) AS last_activity_date,
  h.product_name AS last_active_product_name, h.product_type AS last_active_product_type,
  (SELECT offer_id FROM offer) AS offer_id,
  COALESCE((SELECT offer_name FROM offer), 'retention_campaign_default') AS offer_name
FROM act a LEFT JOIN hold h ON a.client_id = h.client_id
WHERE a.last_activity_date < {as_of} - 60
