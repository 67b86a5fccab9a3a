WITH lists AS (
    SELECT *, count(*) OVER (PARTITION BY run_id) AS size FROM run_stores WHERE job = 'weekly'
),
seen AS (
    SELECT run_id, store, mac, bool_or(dt BETWEEN run_day - 7 AND run_day - 1) AS in_week
    FROM lists JOIN stored_visits USING (store)
    WHERE mac IS NOT NULL
    GROUP BY ALL
),
reach AS (
    SELECT run_id, mac, count(*) AS ever, count(*) FILTER (in_week) AS that_week
    FROM seen GROUP BY ALL
)
SELECT run_id, store,
    count(mac) FILTER (in_week AND (size = 1 OR that_week > 1)) AS weekly_crossover,
    count(mac) FILTER (size = 1 OR ever > 1) AS total_crossover
FROM lists LEFT JOIN (seen JOIN reach USING (run_id, mac)) USING (run_id, store)
GROUP BY ALL
