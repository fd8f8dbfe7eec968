SELECT client_offer_id, client_id, offer_id, campaign_id, valid_until, 'expired' AS new_offer_status
FROM client_offers
WHERE valid_until < {as_of} AND offer_status IS NOT NULL AND offer_status NOT IN ('accepted', 'rejected', 'expired')
