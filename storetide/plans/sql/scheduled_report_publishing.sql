WITH lists AS (
    SELECT *, count(*) OVER (PARTITION BY run_id) AS size FROM run_stores
),
seen AS (
    SELECT *,
        CASE job WHEN 'daily' THEN dt = run_day - 1
            WHEN 'weekly' THEN dt BETWEEN run_day - 7 AND run_day - 1
            ELSE month(first_seen) = month(run_day) END AS covered
    FROM lists JOIN stored_visits USING (store)
    WHERE covered OR job = 'weekly'
),
addresses AS (
    SELECT run_id, store, mac, count(*) FILTER (covered) AS visits,
        count(mac) OVER anywhere AS ever, count(mac) FILTER (visits > 0) OVER anywhere AS lately
    FROM seen
    GROUP BY run_id, store, mac
    WINDOW anywhere AS (PARTITION BY run_id, mac)
),
figures AS (
    SELECT run_id, store, job, count(mac) FILTER (visits > 0) AS devices,
        count(*) FILTER (visits > 1) AS repeaters,
        count(mac) FILTER (visits > 0 AND (size = 1 OR lately > 1)) AS shared_lately,
        count(mac) FILTER (size = 1 OR ever > 1) AS shared_ever
    FROM lists LEFT JOIN addresses USING (run_id, store)
    GROUP BY ALL
)
SELECT run_id, store, 'visits' AS metric,
    date_trunc(CASE job WHEN 'daily' THEN 'hour' WHEN 'weekly' THEN 'day' ELSE 'week' END, first_seen)
        AS bucket,
    count(*)::DOUBLE AS value
FROM seen WHERE covered GROUP BY ALL
UNION ALL
SELECT run_id, store, 'duration', NULL, avg(minutes) FILTER (covered)
FROM run_stores LEFT JOIN seen USING (run_id, store) GROUP BY run_id, store
UNION ALL
SELECT run_id, store, 'unique', NULL, devices FROM figures
UNION ALL
SELECT run_id, store, 'repeat', NULL, repeaters FROM figures WHERE job <> 'daily'
UNION ALL
SELECT run_id, store, 'crossover', NULL, shared_lately FROM figures WHERE job = 'weekly'
UNION ALL
SELECT run_id, store, 'total_crossover', NULL, shared_ever FROM figures WHERE job = 'weekly'
