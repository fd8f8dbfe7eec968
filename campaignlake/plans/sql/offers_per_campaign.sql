SELECT ca.campaign_name, COUNT(*) AS offers_count
FROM client_offers co JOIN campaigns ca ON co.campaign_id = ca.campaign_id
GROUP BY ca.campaign_name ORDER BY offers_count DESC
