WITH week AS (SELECT * FROM listed_visits WHERE dt BETWEEN DATE '2024-02-25' AND DATE '2024-03-02'),
repeaters AS (SELECT store, mac, count(*) AS visits FROM week GROUP BY ALL HAVING visits > 1),
shared AS (SELECT * FROM weekly_shared WHERE week_start = DATE '2024-02-25')
SELECT store, 'unique_per_day_by_week' AS metric, first_seen::DATE AS day, count(*)::DOUBLE AS value
FROM week GROUP BY ALL
UNION ALL
SELECT store, 'weekly_total_unique', NULL, count(DISTINCT mac)
FROM stores LEFT JOIN week USING (store) GROUP BY store
UNION ALL
SELECT store, 'weekly_total_repeat_customers', NULL, count(visits)
FROM stores LEFT JOIN repeaters USING (store) GROUP BY store
UNION ALL
SELECT store, 'weekly_avg_duration', NULL, avg(minutes)
FROM stores LEFT JOIN week USING (store) GROUP BY store
UNION ALL
SELECT store, 'weekly_crossover', NULL, count(mac)
FROM stores LEFT JOIN shared USING (store) GROUP BY store
UNION ALL
SELECT store, 'total_crossover', NULL, count(mac)
FROM stores LEFT JOIN ever_shared USING (store) GROUP BY store
