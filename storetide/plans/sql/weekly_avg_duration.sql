SELECT store, week_start, avg(minutes) AS duration FROM stored_visits GROUP BY ALL
