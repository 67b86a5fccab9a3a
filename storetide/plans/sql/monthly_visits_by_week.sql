SELECT store, month(first_seen)::INT AS month, date_trunc('week', first_seen)::DATE AS week,
    count(*) AS visits
FROM stored_visits WHERE first_seen IS NOT NULL GROUP BY ALL
