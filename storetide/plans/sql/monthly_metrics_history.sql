WITH dated AS (
    SELECT *, date_trunc('month', first_seen)::DATE AS month,
        count(*) OVER (PARTITION BY store, month, mac) > 1 AS repeats
    FROM stored_visits WHERE first_seen IS NOT NULL
),
figures AS (
    SELECT store, month, count(*) AS visits, count(DISTINCT mac) AS devices,
        count(DISTINCT [mac]) FILTER (repeats) AS repeat_customers, avg(minutes) AS duration
    FROM dated GROUP BY ALL
)
SELECT f.*, earlier.devices AS devices_year_before
FROM figures f LEFT JOIN figures earlier
    ON earlier.store = f.store AND earlier.month = f.month - INTERVAL 1 YEAR
