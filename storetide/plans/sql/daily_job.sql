WITH yesterday AS (SELECT * FROM scan_visits WHERE dt = DATE '2024-03-10')
SELECT store, 'unique_per_hour' AS metric, date_trunc('hour', first_seen) AS time,
    count(*)::DOUBLE AS value
FROM stores JOIN yesterday USING (store) GROUP BY ALL
UNION ALL
SELECT store, 'daily_total_unique', NULL, count(DISTINCT mac)
FROM stores LEFT JOIN yesterday USING (store) GROUP BY store
UNION ALL
SELECT store, 'daily_avg_duration', NULL, avg(minutes)
FROM stores LEFT JOIN yesterday USING (store) GROUP BY store
