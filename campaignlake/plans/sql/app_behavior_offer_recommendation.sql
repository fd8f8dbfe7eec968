WITH ev AS (SELECT DISTINCT * FROM app_clickstream WHERE CAST(event_time AS DATE) >= {as_of} - 30),
views AS (SELECT client_id, screen_name, COUNT(*) AS n FROM ev GROUP BY client_id, screen_name),
top AS (
  SELECT client_id, screen_name, n FROM views
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY n DESC, screen_name ASC NULLS FIRST) = 1),
best AS (
  SELECT p.product_type, o.offer_id, o.offer_name FROM offers o JOIN products p ON o.product_id = p.product_id
  WHERE o.is_active
  QUALIFY row_number() OVER (PARTITION BY p.product_type
    ORDER BY o.limit_amount DESC NULLS LAST, o.interest_rate ASC NULLS FIRST, o.offer_id ASC) = 1),
rec AS (
  SELECT client_id, screen_name AS top_screen_name, n AS top_screen_views,
    CASE screen_name WHEN 'loans_screen' THEN 'cash_loan' WHEN 'deposits_screen' THEN 'deposit'
      WHEN 'insurance_screen' THEN 'insurance' ELSE 'credit_card' END AS recommended_product_type
  FROM top)
SELECT r.*, b.offer_id, b.offer_name FROM rec r LEFT JOIN best b ON r.recommended_product_type = b.product_type
