WITH stays AS (
    SELECT * FROM scan_visits WHERE mac <> '00:00:00:00:00:00' AND first_seen <= last_seen
),
peaks AS (
    SELECT store, dt, count(*) AS peak_devices, peak_time
    FROM (SELECT DISTINCT store, dt, first_seen AS peak_time FROM stays)
    JOIN stays USING (store, dt)
    WHERE peak_time BETWEEN first_seen AND last_seen
    GROUP BY store, dt, peak_time
    QUALIFY row_number() OVER (PARTITION BY store, dt ORDER BY peak_devices DESC, peak_time) = 1
)
SELECT store, dt, peak_devices, peak_time,
    sum(date_sub('second', first_seen, last_seen))::BIGINT AS device_seconds
FROM stays JOIN peaks USING (store, dt)
GROUP BY ALL
