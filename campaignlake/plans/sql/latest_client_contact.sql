SELECT client_id, contact_id, phone, email, viber_id, push_token, preferred_channel, is_verified, updated_at
FROM client_contacts
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC NULLS LAST, contact_id DESC) = 1
