WITH february AS (SELECT * FROM listed_visits WHERE month(first_seen) = 2),
repeaters AS (SELECT store, mac, count(*) AS visits FROM february GROUP BY ALL HAVING visits > 1)
SELECT store, 'monthly_unique_per_week' AS metric, date_trunc('week', first_seen)::DATE AS week,
    count(*)::DOUBLE AS value
FROM february GROUP BY ALL
UNION ALL
SELECT store, 'monthly_total_unique', NULL, count(DISTINCT mac)
FROM stores LEFT JOIN february USING (store) GROUP BY store
UNION ALL
SELECT store, 'monthly_total_repeat', NULL, count(visits)
FROM stores LEFT JOIN repeaters USING (store) GROUP BY store
UNION ALL
SELECT store, 'monthly_avg_duration', NULL, avg(minutes)
FROM stores LEFT JOIN february USING (store) GROUP BY store
