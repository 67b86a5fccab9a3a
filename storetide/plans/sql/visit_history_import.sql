SELECT store, mac, dt, min(first_seen) AS first_seen, max(last_seen) AS last_seen,
    min(power) AS power
FROM stored_visits
WHERE first_seen::DATE = dt AND last_seen::DATE = dt
GROUP BY ALL
