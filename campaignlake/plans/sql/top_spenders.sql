WITH tx AS (SELECT DISTINCT * FROM account_transactions WHERE status = 'successful')
SELECT c.client_id, c.full_name, SUM(t.amount) AS total_amount, COUNT(*) AS transactions_count
FROM tx t JOIN client_products cp ON t.client_product_id = cp.client_product_id
JOIN bank_clients c ON cp.client_id = c.client_id
GROUP BY c.client_id, c.full_name
ORDER BY total_amount DESC NULLS LAST, c.client_id ASC LIMIT 20
