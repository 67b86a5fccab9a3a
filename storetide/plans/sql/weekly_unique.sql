SELECT store, week_start, count(DISTINCT mac) AS visits FROM stored_visits GROUP BY ALL
