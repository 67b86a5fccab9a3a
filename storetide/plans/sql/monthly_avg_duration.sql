SELECT store, month(first_seen)::INT AS month, avg(minutes) AS duration
FROM stored_visits WHERE first_seen IS NOT NULL GROUP BY ALL
