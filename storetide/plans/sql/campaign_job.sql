SELECT campaign_id, 'target' AS series, hour, time, visits FROM campaign_hours WHERE during
UNION ALL
SELECT campaign_id, 'compare', hour, time, visits FROM campaign_hours
