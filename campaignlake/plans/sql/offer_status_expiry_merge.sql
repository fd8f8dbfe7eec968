SELECT client_offer_id,
  CASE WHEN valid_until < {as_of} AND offer_status IS NOT NULL AND offer_status NOT IN ('accepted', 'rejected', 'expired')
       THEN 'expired' ELSE offer_status END AS offer_status,
  COALESCE(valid_until < {as_of} AND offer_status IS NOT NULL AND offer_status NOT IN ('accepted', 'rejected', 'expired'), FALSE) AS expired_now
FROM client_offers
