WITH tx AS (SELECT DISTINCT * FROM account_transactions WHERE status = 'successful'),
ev AS (SELECT DISTINCT * FROM app_clickstream),
turnover AS (
  SELECT cp.client_id,
    SUM(t.amount) FILTER (WHERE CAST(t.transaction_date AS DATE) >= {as_of} - 90) AS t90,
    SUM(t.amount) FILTER (WHERE CAST(t.transaction_date AS DATE) >= {as_of} - 180) AS t180
  FROM tx t JOIN client_products cp ON t.client_product_id = cp.client_product_id GROUP BY cp.client_id),
hold AS (
  SELECT client_id, COUNT(*) FILTER (WHERE status = 'active') AS n_active,
         AVG(COALESCE(balance, 0)) FILTER (WHERE status = 'active') AS avg_balance
  FROM client_products GROUP BY client_id),
app AS (
  SELECT client_id, COUNT(*) FILTER (WHERE CAST(event_time AS DATE) >= {as_of} - 30) AS n30,
    COUNT(*) FILTER (WHERE CAST(event_time AS DATE) >= {as_of} - 90) AS n90
  FROM ev GROUP BY client_id),
resp AS (
  SELECT client_id, COUNT(*) FILTER (WHERE offer_status = 'accepted') AS acc,
         COUNT(*) FILTER (WHERE offer_status = 'rejected') AS rej
  FROM client_offers GROUP BY client_id)
SELECT c.client_id, CAST(COALESCE(t.t90, 0) AS DOUBLE) AS turnover_90d, CAST(COALESCE(t.t180, 0) AS DOUBLE) AS turnover_180d,
  CAST(COALESCE(h.n_active, 0) AS BIGINT) AS active_products_count, CAST(COALESCE(h.avg_balance, 0) AS DOUBLE) AS avg_balance,
  CAST(COALESCE(a.n30, 0) AS BIGINT) AS app_events_30d, CAST(COALESCE(a.n90, 0) AS BIGINT) AS app_events_90d,
  CAST(COALESCE(r.acc, 0) AS BIGINT) AS accepted_offers_count, CAST(COALESCE(r.rej, 0) AS BIGINT) AS rejected_offers_count
FROM bank_clients c LEFT JOIN turnover t ON c.client_id = t.client_id LEFT JOIN hold h ON c.client_id = h.client_id
LEFT JOIN app a ON c.client_id = a.client_id LEFT JOIN resp r ON c.client_id = r.client_id
