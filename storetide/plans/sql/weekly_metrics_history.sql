WITH repeaters AS (
    SELECT store, week_start, mac FROM listed_visits GROUP BY ALL HAVING count(*) > 1
)
SELECT store, week_start, count(*) AS visits, count(DISTINCT mac) AS devices,
    (SELECT count(*) FROM repeaters r WHERE r.store = v.store AND r.week_start = v.week_start)
        AS repeat_customers,
    avg(minutes) AS duration,
    (SELECT count(*) FROM weekly_shared s WHERE s.store = v.store AND s.week_start = v.week_start)
        AS crossover
FROM listed_visits v
GROUP BY store, week_start
