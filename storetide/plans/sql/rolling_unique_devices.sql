SELECT d.store, d.dt, d.devices AS devices_1,
    count(DISTINCT mac) FILTER (d.dt - v.dt < 7) AS devices_7, count(DISTINCT mac) AS devices_28
FROM daily_devices d JOIN device_days v ON v.store = d.store AND v.dt BETWEEN d.dt - 27 AND d.dt
GROUP BY ALL
