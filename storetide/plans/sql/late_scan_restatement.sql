WITH marked AS (SELECT *, received_at >= dt + INTERVAL 27 HOUR AS late FROM day_scans),
late AS (SELECT store, dt, count(*) AS late_scans FROM marked WHERE late GROUP BY ALL),
reported AS (
    SELECT store, dt, count(mac) AS devices, avg(minutes) AS duration
    FROM (
        SELECT store, dt, mac, date_sub('minute', min(first_seen), max(last_seen)) AS minutes
        FROM marked WHERE NOT late GROUP BY ALL
    )
    GROUP BY ALL
),
restated AS (
    SELECT store, dt, count(mac) AS devices, avg(minutes) AS duration FROM scan_visits GROUP BY ALL
)
SELECT store, dt, late_scans, coalesce(reported.devices, 0) AS reported_devices,
    restated.devices AS final_devices, reported.duration AS reported_duration,
    restated.duration AS final_duration
FROM late JOIN restated USING (store, dt) LEFT JOIN reported USING (store, dt)
