SELECT store, month, days, count(*) AS devices, devices * (days - 1) AS repeat_visits,
    devices * days / sum(devices * days) OVER (PARTITION BY store, month) AS traffic_share
FROM (SELECT store, month, mac, count(*)::INT AS days FROM device_days GROUP BY ALL)
GROUP BY store, month, days
