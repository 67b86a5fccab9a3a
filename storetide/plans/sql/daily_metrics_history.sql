WITH peaks AS (
    SELECT store, dt, hour(first_seen)::INT AS peak_hour, count(*) AS peak_visits
    FROM scan_visits
    GROUP BY store, dt, peak_hour
    QUALIFY row_number() OVER (PARTITION BY store, dt ORDER BY peak_visits DESC, peak_hour) = 1
)
SELECT store, dt, count(*) AS visits, count(DISTINCT mac) AS devices, avg(minutes) AS duration,
    peak_hour, peak_visits
FROM scan_visits JOIN peaks USING (store, dt)
GROUP BY ALL
