WITH tx AS (SELECT DISTINCT * FROM account_transactions),
ev AS (SELECT DISTINCT * FROM app_clickstream),
seg AS (
  SELECT client_id, segment_name FROM client_segments
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC NULLS LAST, segment_id DESC) = 1),
turnover AS (
  SELECT cp.client_id, SUM(t.amount) AS t180 FROM tx t JOIN client_products cp ON t.client_product_id = cp.client_product_id
  WHERE t.status = 'successful' AND CAST(t.transaction_date AS DATE) >= {as_of} - 180 GROUP BY cp.client_id),
hold AS (
  SELECT client_id, COUNT(*) FILTER (WHERE status = 'active') AS n_active,
         AVG(COALESCE(balance, 0)) FILTER (WHERE status = 'active') AS avg_balance
  FROM client_products GROUP BY client_id),
app AS (SELECT client_id, COUNT(*) AS n FROM ev WHERE CAST(event_time AS DATE) >= {as_of} - 90 GROUP BY client_id),
base AS (
  SELECT s.client_id, s.segment_name,
    CAST(COALESCE(t.t180, 0) AS DOUBLE) AS total_turnover_180d,
    CAST(COALESCE(h.n_active, 0) AS BIGINT) AS active_products_count,
    CAST(COALESCE(h.avg_balance, 0) AS DOUBLE) AS avg_balance,
    CAST(COALESCE(a.n, 0) AS BIGINT) AS app_events_90d
  FROM seg s LEFT JOIN turnover t ON s.client_id = t.client_id
  LEFT JOIN hold h ON s.client_id = h.client_id LEFT JOIN app a ON s.client_id = a.client_id
  WHERE s.segment_name IN ('mass', 'salary')),
scored AS (
  SELECT *, CAST((CASE WHEN total_turnover_180d >= 400000 THEN 3 WHEN total_turnover_180d >= 150000 THEN 2 ELSE 1 END)
    + (CASE WHEN active_products_count >= 4 THEN 2 WHEN active_products_count >= 2 THEN 1 ELSE 0 END)
    + (CASE WHEN avg_balance >= 120000 THEN 2 WHEN avg_balance >= 50000 THEN 1 ELSE 0 END)
    + (CASE WHEN app_events_90d >= 40 THEN 2 WHEN app_events_90d >= 15 THEN 1 ELSE 0 END) AS INTEGER) AS premium_score
  FROM base)
SELECT * FROM scored WHERE premium_score > 2
