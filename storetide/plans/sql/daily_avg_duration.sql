SELECT store, dt, avg(minutes) AS duration FROM scan_visits GROUP BY ALL
