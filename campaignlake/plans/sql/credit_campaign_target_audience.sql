WITH tx AS (SELECT DISTINCT * FROM account_transactions),
ev AS (SELECT DISTINCT * FROM app_clickstream),
credit_holders AS (
  SELECT DISTINCT cp.client_id FROM client_products cp JOIN products p ON cp.product_id = p.product_id
  WHERE cp.status = 'active' AND p.product_type IN ('credit_card', 'cash_loan')),
turnover AS (
  SELECT cp.client_id, SUM(t.amount) AS t90
  FROM tx t JOIN client_products cp ON t.client_product_id = cp.client_product_id
  WHERE t.status = 'successful' AND CAST(t.transaction_date AS DATE) >= {as_of} - 90
  GROUP BY cp.client_id),
app AS (
  SELECT client_id, COUNT(*) AS n FROM ev
  WHERE CAST(event_time AS DATE) >= {as_of} - 90 AND screen_name IN ('loans_screen', 'cards_screen')
  GROUP BY client_id),
seg AS (
  SELECT client_id, segment_name FROM client_segments
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC NULLS LAST, segment_id DESC) = 1),
con AS (
  SELECT client_id, phone, email FROM client_contacts
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC NULLS LAST, contact_id DESC) = 1),
best AS (
  SELECT p.product_type, o.offer_id, o.offer_name FROM offers o JOIN products p ON o.product_id = p.product_id
  WHERE o.is_active AND p.product_type IN ('credit_card', 'cash_loan')
  QUALIFY row_number() OVER (PARTITION BY p.product_type
          ORDER BY o.limit_amount DESC NULLS LAST, o.interest_rate ASC NULLS FIRST, o.offer_id ASC) = 1),
scored AS (
  SELECT c.client_id, c.person_code, c.full_name, k.phone, k.email, s.segment_name,
    CAST((CASE WHEN COALESCE(t.t90, 0) >= 200000 THEN 3 WHEN COALESCE(t.t90, 0) >= 80000 THEN 2 ELSE 1 END)
    + (CASE WHEN COALESCE(a.n, 0) >= 10 THEN 2 WHEN COALESCE(a.n, 0) >= 3 THEN 1 ELSE 0 END)
    + (CASE WHEN s.segment_name IN ('vip', 'premium') THEN 2 WHEN s.segment_name = 'salary' THEN 1 ELSE 0 END) AS INTEGER) AS credit_score
  FROM bank_clients c
  LEFT JOIN turnover t ON c.client_id = t.client_id
  LEFT JOIN app a ON c.client_id = a.client_id
  LEFT JOIN seg s ON c.client_id = s.client_id
  LEFT JOIN con k ON c.client_id = k.client_id
  WHERE c.is_active AND c.client_id NOT IN (SELECT client_id FROM credit_holders WHERE client_id IS NOT NULL))
SELECT sc.client_id, sc.person_code, sc.full_name, sc.phone, sc.email,
       COALESCE(sc.segment_name, 'unclassified') AS segment_name, b.offer_id, b.offer_name,
       CASE WHEN sc.phone IS NOT NULL THEN 'sms' WHEN sc.email IS NOT NULL THEN 'email' ELSE 'push' END AS channel,
       sc.credit_score,
       CAST(CASE WHEN sc.credit_score >= 6 THEN 1 WHEN sc.credit_score >= 4 THEN 2 ELSE 3 END AS INTEGER) AS priority
FROM scored sc, best b
