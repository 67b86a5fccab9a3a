WITH waits AS (
    SELECT store, (dt - lag(dt) OVER (PARTITION BY store, mac ORDER BY dt))::INT AS gap
    FROM device_days
),
ranked AS (
    SELECT *, count(gap) OVER (PARTITION BY store ORDER BY gap) AS up_to,
        count(gap) OVER (PARTITION BY store) AS total
    FROM waits
),
lapsed AS (
    SELECT store, mac FROM device_days GROUP BY ALL
    HAVING count(*) >= 3 AND max(dt) < (SELECT max(dt) - 28 FROM device_days)
)
SELECT store, count(gap) AS gaps, avg(gap) AS mean_gap,
    min(gap) FILTER (up_to * 2 >= total) AS median_gap,
    min(gap) FILTER (up_to * 10 >= total * 9) AS p90_gap,
    (SELECT count(*) FROM lapsed l WHERE l.store = r.store) AS lapsed_devices
FROM ranked r
GROUP BY store
