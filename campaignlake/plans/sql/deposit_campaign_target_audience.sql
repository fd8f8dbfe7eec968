WITH tx AS (SELECT DISTINCT * FROM account_transactions),
ev AS (SELECT DISTINCT * FROM app_clickstream),
bal AS (
  SELECT client_id, AVG(COALESCE(balance, 0)) AS avg_balance FROM client_products
  WHERE status = 'active' GROUP BY client_id),
depositors AS (
  SELECT DISTINCT cp.client_id FROM client_products cp JOIN products p ON cp.product_id = p.product_id
  WHERE cp.status = 'active' AND p.product_type = 'deposit'),
salary AS (
  SELECT cp.client_id, COUNT(*) AS n FROM tx t JOIN client_products cp ON t.client_product_id = cp.client_product_id
  WHERE t.status = 'successful' AND t.transaction_type = 'salary' AND CAST(t.transaction_date AS DATE) >= {as_of} - 180
  GROUP BY cp.client_id),
app AS (
  SELECT client_id, COUNT(*) AS n FROM ev
  WHERE CAST(event_time AS DATE) >= {as_of} - 90 AND screen_name = 'deposits_screen' GROUP BY client_id),
seg AS (
  SELECT client_id, segment_name FROM client_segments
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC NULLS LAST, segment_id DESC) = 1),
offer AS (
  SELECT o.offer_id, o.min_income FROM offers o JOIN products p ON o.product_id = p.product_id
  WHERE o.is_active AND p.product_type = 'deposit'
  ORDER BY o.interest_rate DESC NULLS LAST, o.offer_id ASC LIMIT 1)
SELECT c.client_id, c.full_name, COALESCE(s.segment_name, 'unclassified') AS segment_name, b.avg_balance,
  CAST(COALESCE(sa.n, 0) AS BIGINT) AS salary_transactions_count,
  CAST((CASE WHEN b.avg_balance >= 200000 THEN 3 WHEN b.avg_balance >= 100000 THEN 2 ELSE 1 END)
  + (CASE WHEN COALESCE(sa.n, 0) >= 4 THEN 2 WHEN COALESCE(sa.n, 0) >= 2 THEN 1 ELSE 0 END)
  + (CASE WHEN COALESCE(a.n, 0) >= 5 THEN 2 WHEN COALESCE(a.n, 0) >= 2 THEN 1 ELSE 0 END) AS INTEGER) AS deposit_score,
  o.offer_id,
  CASE WHEN o.min_income >= 50000 THEN 'manager_call' ELSE 'email' END AS channel
FROM bank_clients c
JOIN bal b ON c.client_id = b.client_id
CROSS JOIN offer o
LEFT JOIN salary sa ON c.client_id = sa.client_id
LEFT JOIN app a ON c.client_id = a.client_id
LEFT JOIN seg s ON c.client_id = s.client_id
WHERE c.is_active AND b.avg_balance >= 50000
  AND c.client_id NOT IN (SELECT client_id FROM depositors WHERE client_id IS NOT NULL)
