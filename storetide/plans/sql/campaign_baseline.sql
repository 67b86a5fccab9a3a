SELECT campaign_id, hour, time, visits FROM campaign_hours
