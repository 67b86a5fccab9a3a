SELECT campaign_id, dt, count(*) AS visits,
    (sum(count(*)) OVER (PARTITION BY campaign_id ORDER BY dt))::BIGINT AS visits_so_far
FROM campaign_periods JOIN scan_visits USING (store)
WHERE dt BETWEEN first_day AND last_day
GROUP BY campaign_id, dt
