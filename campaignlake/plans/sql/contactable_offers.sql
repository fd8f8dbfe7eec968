SELECT c.client_id, c.person_code, c.full_name, cc.phone, cc.email, cs.segment_name, o.offer_name, co.channel, co.score
FROM bank_clients c
JOIN client_contacts cc ON c.client_id = cc.client_id
JOIN client_segments cs ON c.client_id = cs.client_id
JOIN client_offers co ON c.client_id = co.client_id
JOIN offers o ON co.offer_id = o.offer_id
WHERE c.is_active AND o.is_active AND co.offer_status IN ('prepared', 'sent', 'delivered', 'opened')
