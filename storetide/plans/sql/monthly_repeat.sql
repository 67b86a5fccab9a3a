SELECT store, month, count(*) FILTER (visits > 1) AS repeat_customers
FROM (
    SELECT store, month(first_seen)::INT AS month, mac, count(*) AS visits
    FROM stored_visits WHERE first_seen IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
