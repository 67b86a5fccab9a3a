WITH arrivals AS (
    SELECT mac, dt, store, min(first_seen) AS time
    FROM device_visits WHERE first_seen IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT mac, store AS from_store, lead(store) OVER in_order AS to_store,
        date_sub('second', time, lead(time) OVER in_order) AS seconds
    FROM arrivals
    WINDOW in_order AS (PARTITION BY mac, dt ORDER BY time, store)
)
SELECT from_store, to_store, count(*) AS moves, count(DISTINCT mac) AS devices,
    avg(seconds) AS mean_seconds, count(*) / sum(count(*)) OVER (PARTITION BY from_store) AS share
FROM steps
WHERE to_store IS NOT NULL
GROUP BY from_store, to_store
