SELECT store, mac, min(dt) AS first_day, max(dt) AS last_day,
    count(*) OVER (PARTITION BY mac) - 1 AS other_stores
FROM (SELECT store, mac, dt FROM stored_visits UNION SELECT store, mac, dt FROM day_scans)
WHERE mac IS NOT NULL
GROUP BY store, mac
