SELECT store, dt, count(DISTINCT mac) AS visits FROM scan_visits GROUP BY ALL
