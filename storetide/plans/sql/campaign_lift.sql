SELECT campaign_id, count(dt) FILTER (dt BETWEEN first_day AND last_day) AS observed_days,
    avg(devices) FILTER (dt BETWEEN first_day AND last_day) AS campaign_mean,
    avg(devices) AS baseline_mean, campaign_mean / baseline_mean AS lift
FROM campaign_periods LEFT JOIN daily_devices USING (store)
GROUP BY campaign_id
