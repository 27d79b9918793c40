-- Paid-advertising and social-platform flags per event id of kept channel touches.
SELECT event_id,
       max(CASE WHEN channel = 'ad_external' THEN 1 ELSE 0 END) AS is_paid_ad,
       max(CASE WHEN platform = 'lumo' AND channel IN ('ad_external', 'content') THEN 1 ELSE 0 END) AS is_social
FROM channel_touches
WHERE location_type = 1 AND is_offline = 0 AND date_range = 7
  AND placement NOT IN ('organic_result', 'cross_sell_card') AND channel NOT IN ('private_domain', 'offline_store')
GROUP BY event_id
