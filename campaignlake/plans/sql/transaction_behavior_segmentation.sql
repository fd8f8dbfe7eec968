WITH tx AS (SELECT DISTINCT * FROM account_transactions
  WHERE status = 'successful' AND CAST(transaction_date AS DATE) >= {as_of} - 90),
per AS (
  SELECT cp.client_id, SUM(t.amount) AS total_amount, AVG(t.amount) AS avg_amount, COUNT(*) AS transactions_count,
    COUNT(DISTINCT t.merchant_category) AS distinct_merchant_categories
  FROM tx t JOIN client_products cp ON t.client_product_id = cp.client_product_id GROUP BY cp.client_id),
seg AS (
  SELECT client_id, segment_name FROM client_segments
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC NULLS LAST, segment_id DESC) = 1)
SELECT p.client_id, p.total_amount, p.avg_amount, p.transactions_count, p.distinct_merchant_categories,
  CASE WHEN p.transactions_count >= 60 OR COALESCE(p.total_amount, 0) >= 250000 THEN 'high_activity'
       WHEN p.transactions_count >= 25 OR COALESCE(p.total_amount, 0) >= 90000 THEN 'medium_activity'
       ELSE 'low_activity' END AS activity_group,
  COALESCE(s.segment_name, 'unclassified') AS segment_name
FROM per p LEFT JOIN seg s ON p.client_id = s.client_id
