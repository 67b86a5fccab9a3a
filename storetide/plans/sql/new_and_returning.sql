SELECT store, dt, count(*) FILTER (dt = first_here) AS new_devices,
    count(*) FILTER (dt > first_here) AS returning_devices,
    count(*) FILTER (dt = first_anywhere) AS new_everywhere
FROM (
    SELECT *, min(dt) OVER (PARTITION BY store, mac) AS first_here,
        min(dt) OVER (PARTITION BY mac) AS first_anywhere
    FROM device_days
)
GROUP BY ALL
