WITH dated AS (SELECT *, date_trunc('month', dt)::DATE AS month FROM device_visits),
kinds AS (
    SELECT store, month, mac, count(DISTINCT dt) FILTER (minutes >= 240) >= 10 AS resident
    FROM dated GROUP BY ALL
)
SELECT store, month, count(DISTINCT mac) FILTER (resident) AS residents,
    count(DISTINCT mac) FILTER (NOT resident) AS other_devices,
    avg(minutes) FILTER (resident) AS resident_duration,
    avg(minutes) FILTER (NOT resident) AS other_duration
FROM dated JOIN kinds USING (store, month, mac)
GROUP BY ALL
