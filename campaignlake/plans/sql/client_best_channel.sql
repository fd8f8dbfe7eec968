WITH ev AS (SELECT DISTINCT * FROM mailing_events),
rows AS (
  SELECT co.client_id, co.channel, co.offer_status, e.event_type
  FROM client_offers co LEFT JOIN ev e ON co.client_offer_id = e.client_offer_id),
grp AS (
  SELECT client_id, channel,
    COUNT(*) FILTER (WHERE event_type = 'sent') AS n_sent,
    COUNT(*) FILTER (WHERE event_type = 'delivered') AS n_del,
    COUNT(*) FILTER (WHERE event_type = 'opened') AS n_open,
    COUNT(*) FILTER (WHERE event_type = 'clicked') AS n_click,
    COUNT(*) FILTER (WHERE offer_status = 'accepted') AS n_acc
  FROM rows GROUP BY client_id, channel),
pref AS (SELECT DISTINCT client_id, preferred_channel FROM client_contacts WHERE preferred_channel IN ('sms', 'email', 'push')),
scored AS (
  SELECT g.client_id, g.channel, g.n_acc,
    2 * g.n_del + 3 * g.n_open + 5 * g.n_click + 10 * g.n_acc
      + CASE WHEN EXISTS (SELECT 1 FROM pref p WHERE p.client_id = g.client_id AND p.preferred_channel = g.channel) THEN 5 ELSE 0 END AS tenths
  FROM grp g WHERE g.n_sent > 0)
SELECT client_id, channel AS best_channel, CAST(tenths AS DOUBLE) / 10 AS channel_score
FROM scored
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY tenths DESC, n_acc DESC, channel ASC NULLS FIRST) = 1
