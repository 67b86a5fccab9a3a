WITH nights AS (
    SELECT store, DATE '2024-04-27' + number::INT AS dt FROM stores, range(8) AS days(number)
),
visits AS (
    SELECT store, mac, first_seen::DATE AS dt, min(first_seen) AS arrival,
        date_sub('minute', min(first_seen), max(last_seen)) AS minutes
    FROM (
        FROM timed_scans
        UNION ALL BY NAME
        FROM upload_lines WHERE status = 'ok' AND mac IS DISTINCT FROM 'mac'
    )
    WHERE first_seen::DATE = last_seen::DATE AND received_at < first_seen::DATE + INTERVAL 27 HOUR
    GROUP BY 1, 2, 3
)
SELECT store, dt, 'unique_per_hour' AS metric, date_trunc('hour', arrival) AS time,
    count(*)::DOUBLE AS value
FROM nights JOIN visits USING (store, dt) GROUP BY ALL
UNION ALL
SELECT store, dt, 'daily_total_unique', NULL, count(DISTINCT mac)
FROM nights LEFT JOIN visits USING (store, dt) GROUP BY store, dt
UNION ALL
SELECT store, dt, 'daily_avg_duration', NULL, avg(minutes)
FROM nights LEFT JOIN visits USING (store, dt) GROUP BY store, dt
