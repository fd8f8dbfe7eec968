SELECT 'client_contacts.client_id' AS reference, CAST(COUNT(*) AS BIGINT) AS checked_rows, CAST(COUNT(*) FILTER (WHERE client_id NOT IN (SELECT client_id FROM bank_clients WHERE client_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM client_contacts WHERE client_id IS NOT NULL
UNION ALL
SELECT 'client_segments.client_id' AS reference, CAST(COUNT(*) AS BIGINT) AS checked_rows, CAST(COUNT(*) FILTER (WHERE client_id NOT IN (SELECT client_id FROM bank_clients WHERE client_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM client_segments WHERE client_id IS NOT NULL
UNION ALL
SELECT 'client_products.client_id' AS reference, CAST(COUNT(*) AS BIGINT) AS checked_rows, CAST(COUNT(*) FILTER (WHERE client_id NOT IN (SELECT client_id FROM bank_clients WHERE client_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM client_products WHERE client_id IS NOT NULL
UNION ALL
SELECT 'app_clickstream.client_id' AS reference, CAST(COUNT(*) AS BIGINT) AS checked_rows, CAST(COUNT(*) FILTER (WHERE client_id NOT IN (SELECT client_id FROM bank_clients WHERE client_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM app_clickstream WHERE client_id IS NOT NULL
UNION ALL
SELECT 'client_offers.client_id' AS reference, CAST(COUNT(*) AS BIGINT) AS checked_rows, CAST(COUNT(*) FILTER (WHERE client_id NOT IN (SELECT client_id FROM bank_clients WHERE client_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM client_offers WHERE client_id IS NOT NULL
UNION ALL
SELECT 'client_products.product_id' AS reference, CAST(COUNT(*) AS BIGINT) AS checked_rows, CAST(COUNT(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM client_products WHERE product_id IS NOT NULL
UNION ALL
SELECT 'offers.product_id' AS reference, CAST(COUNT(*) AS BIGINT) AS checked_rows, CAST(COUNT(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM offers WHERE product_id IS NOT NULL
UNION ALL
SELECT 'app_clickstream.product_id' AS reference, CAST(COUNT(*) AS BIGINT) AS checked_rows, CAST(COUNT(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM app_clickstream WHERE product_id IS NOT NULL
UNION ALL
SELECT 'account_transactions.client_product_id' AS reference, CAST(COUNT(*) AS BIGINT) AS checked_rows, CAST(COUNT(*) FILTER (WHERE client_product_id NOT IN (SELECT client_product_id FROM client_products WHERE client_product_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM account_transactions WHERE client_product_id IS NOT NULL
UNION ALL
SELECT 'client_offers.offer_id' AS reference, CAST(COUNT(*) AS BIGINT) AS checked_rows, CAST(COUNT(*) FILTER (WHERE offer_id NOT IN (SELECT offer_id FROM offers WHERE offer_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM client_offers WHERE offer_id IS NOT NULL
UNION ALL
SELECT 'client_offers.campaign_id' AS reference, CAST(COUNT(*) AS BIGINT) AS checked_rows, CAST(COUNT(*) FILTER (WHERE campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM client_offers WHERE campaign_id IS NOT NULL
UNION ALL
SELECT 'mailing_events.client_offer_id' AS reference, CAST(COUNT(*) AS BIGINT) AS checked_rows, CAST(COUNT(*) FILTER (WHERE client_offer_id NOT IN (SELECT client_offer_id FROM client_offers WHERE client_offer_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM mailing_events WHERE client_offer_id IS NOT NULL
