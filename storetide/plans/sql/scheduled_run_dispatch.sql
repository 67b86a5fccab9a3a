WITH covered AS (
    SELECT run_id, v.* FROM run_stores r JOIN stored_visits v
        ON job = 'daily' AND v.store = r.store AND dt = run_day - 1
    UNION ALL
    SELECT run_id, v.* FROM run_stores r JOIN stored_visits v
        ON job = 'weekly' AND v.store = r.store AND dt BETWEEN run_day - 7 AND run_day - 1
    UNION ALL
    SELECT run_id, v.* FROM run_stores r JOIN stored_visits v
        ON job = 'monthly' AND v.store = r.store AND month(first_seen) = month(run_day)
)
SELECT run_id, store, job, if(job = 'daily', run_day - 1, run_day) AS output_day,
    count(dt) AS visits, count(DISTINCT mac) AS devices, avg(minutes) AS duration
FROM run_stores LEFT JOIN covered USING (run_id, store)
GROUP BY ALL
