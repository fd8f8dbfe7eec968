SELECT client_id, segment_id, segment_name, segment_score, income_group, risk_level, updated_at
FROM client_segments
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC NULLS LAST, segment_id DESC) = 1
