WITH tx AS (SELECT DISTINCT * FROM account_transactions),
ev AS (SELECT DISTINCT * FROM app_clickstream),
turnover AS (
  SELECT cp.client_id, SUM(t.amount) AS t180 FROM tx t JOIN client_products cp ON t.client_product_id = cp.client_product_id
  WHERE t.status = 'successful' AND CAST(t.transaction_date AS DATE) >= {as_of} - 180 GROUP BY cp.client_id),
hold AS (
  SELECT client_id, COUNT(*) FILTER (WHERE status = 'active') AS n_active,
         AVG(COALESCE(balance, 0)) FILTER (WHERE status = 'active') AS avg_balance
  FROM client_products GROUP BY client_id),
acc AS (SELECT client_id, COUNT(*) FILTER (WHERE offer_status = 'accepted') AS n FROM client_offers GROUP BY client_id),
app AS (SELECT client_id, COUNT(*) AS n FROM ev WHERE CAST(event_time AS DATE) >= {as_of} - 90 GROUP BY client_id),
base AS (
  SELECT c.client_id, c.full_name, CAST(COALESCE(t.t180, 0) AS DOUBLE) AS total_turnover_180d,
    CAST(COALESCE(h.avg_balance, 0) AS DOUBLE) AS avg_balance, CAST(COALESCE(h.n_active, 0) AS BIGINT) AS active_products_count,
    CAST(COALESCE(a.n, 0) AS BIGINT) AS accepted_offers_count, CAST(COALESCE(e.n, 0) AS BIGINT) AS app_events_90d
  FROM bank_clients c LEFT JOIN turnover t ON c.client_id = t.client_id LEFT JOIN hold h ON c.client_id = h.client_id
  LEFT JOIN acc a ON c.client_id = a.client_id LEFT JOIN app e ON c.client_id = e.client_id
  WHERE c.is_active)
SELECT *, total_turnover_180d / 100000 + avg_balance / 50000 + 0.5 * active_products_count
  + 0.7 * accepted_offers_count + app_events_90d / 20.0 AS value_score
FROM base
ORDER BY value_score DESC, total_turnover_180d DESC, client_id ASC
LIMIT 1000
