SELECT store, week_start, first_seen::DATE AS day, count(*) AS visits
FROM stored_visits GROUP BY ALL
