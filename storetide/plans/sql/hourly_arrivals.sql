SELECT store, date_trunc('hour', first_seen) AS time, count(*) AS visits
FROM scan_visits GROUP BY ALL
