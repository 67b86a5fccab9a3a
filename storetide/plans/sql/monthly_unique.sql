SELECT store, month(first_seen)::INT AS month, count(DISTINCT mac) AS visits
FROM stored_visits WHERE first_seen IS NOT NULL GROUP BY ALL
