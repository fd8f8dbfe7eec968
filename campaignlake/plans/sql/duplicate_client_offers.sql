WITH g AS (
  SELECT client_id, offer_id, campaign_id, COUNT(*) AS duplicate_count,
    MIN(assigned_date) AS first_assigned_date, MAX(assigned_date) AS last_assigned_date
  FROM client_offers GROUP BY client_id, offer_id, campaign_id HAVING COUNT(*) > 1)
SELECT g.client_id, c.person_code, c.full_name, g.offer_id, g.campaign_id, g.duplicate_count,
  g.first_assigned_date, g.last_assigned_date
FROM g LEFT JOIN bank_clients c ON g.client_id = c.client_id
