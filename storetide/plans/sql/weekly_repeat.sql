SELECT store, week_start, count(*) FILTER (visits > 1) AS repeat_customers
FROM (SELECT store, week_start, mac, count(*) AS visits FROM stored_visits GROUP BY ALL)
GROUP BY ALL
