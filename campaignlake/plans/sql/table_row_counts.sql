SELECT 'bank_clients' AS table_name, COUNT(*) AS rows FROM bank_clients
UNION ALL
SELECT 'client_contacts' AS table_name, COUNT(*) AS rows FROM client_contacts
UNION ALL
SELECT 'client_segments' AS table_name, COUNT(*) AS rows FROM client_segments
UNION ALL
SELECT 'products' AS table_name, COUNT(*) AS rows FROM products
UNION ALL
SELECT 'offers' AS table_name, COUNT(*) AS rows FROM offers
UNION ALL
SELECT 'campaigns' AS table_name, COUNT(*) AS rows FROM campaigns
UNION ALL
SELECT 'client_products' AS table_name, COUNT(*) AS rows FROM client_products
UNION ALL
SELECT 'account_transactions' AS table_name, COUNT(*) AS rows FROM account_transactions
UNION ALL
SELECT 'app_clickstream' AS table_name, COUNT(*) AS rows FROM app_clickstream
UNION ALL
SELECT 'client_offers' AS table_name, COUNT(*) AS rows FROM client_offers
UNION ALL
SELECT 'mailing_events' AS table_name, COUNT(*) AS rows FROM mailing_events
UNION ALL
SELECT 'etl_task_metrics' AS table_name, COUNT(*) AS rows FROM etl_task_metrics
