WITH arrivals AS (
    SELECT store, isodow(first_seen)::INT AS weekday, hour(first_seen)::INT AS hour,
        first_seen::DATE AS day
    FROM stored_visits WHERE first_seen IS NOT NULL
),
open_days AS (SELECT store, weekday, count(DISTINCT day) AS days FROM arrivals GROUP BY ALL)
SELECT store, weekday, hour, count(*) AS visits, count(*) / days AS mean_visits,
    (rank() OVER (PARTITION BY store ORDER BY mean_visits DESC))::INT AS busy_rank
FROM arrivals JOIN open_days USING (store, weekday)
GROUP BY store, weekday, hour, days
