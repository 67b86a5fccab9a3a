WITH firsts AS (SELECT store, mac, min(week_start) AS week FROM listed_visits GROUP BY ALL),
shared AS (
    SELECT own.store, own.mac, min(greatest(own.week, other.week)) AS week_start
    FROM firsts own JOIN firsts other ON other.mac = own.mac AND other.store <> own.store
    GROUP BY ALL
)
SELECT store, week_start, count(*) AS newly_shared,
    (sum(count(*)) OVER (PARTITION BY store ORDER BY week_start))::BIGINT AS num_devices
FROM shared
GROUP BY store, week_start
