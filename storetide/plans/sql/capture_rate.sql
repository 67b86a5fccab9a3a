SELECT store, dt, count(*) AS detected, count(*) FILTER (came_in) AS entered,
    entered / detected AS capture_rate
FROM (
    SELECT store, dt, mac, max(power) FILTER (power < -1) >= -70
        AND date_sub('second', min(first_seen), max(last_seen)) >= 300 AS came_in
    FROM day_scans WHERE mac <> '00:00:00:00:00:00' GROUP BY store, dt, mac
)
GROUP BY store, dt
