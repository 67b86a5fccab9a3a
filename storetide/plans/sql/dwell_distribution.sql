WITH ranked AS (
    SELECT store, date_trunc('month', dt)::DATE AS month, minutes,
        count(*) OVER (PARTITION BY store, month ORDER BY minutes) AS up_to,
        count(*) OVER (PARTITION BY store, month) AS total
    FROM device_visits WHERE first_seen <= last_seen
)
SELECT store, month, count(*) AS visits, min(minutes) FILTER (up_to * 2 >= total) AS median_minutes,
    min(minutes) FILTER (up_to * 10 >= total * 9) AS p90_minutes,
    count(*) FILTER (minutes < 5) AS short_visits, count(*) FILTER (minutes >= 240) AS long_visits
FROM ranked
GROUP BY ALL
