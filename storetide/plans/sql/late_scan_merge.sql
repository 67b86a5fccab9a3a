WITH both_sides AS (
    SELECT store, mac, dt, first_seen AS began, last_seen AS ended, power AS signal, true AS stored
    FROM stored_visits WHERE first_seen::DATE = dt AND last_seen::DATE = dt
    UNION ALL
    SELECT store, mac, dt, first_seen, last_seen, power, false FROM day_scans
)
SELECT store, mac, dt, min(began) AS first_seen, max(ended) AS last_seen, min(signal) AS power,
    CASE WHEN NOT bool_or(stored) THEN 'inserted'
        WHEN first_seen = min(began) FILTER (stored) AND last_seen = max(ended) FILTER (stored)
            AND power IS NOT DISTINCT FROM min(signal) FILTER (stored) THEN 'kept'
        ELSE 'updated' END AS change
FROM both_sides
GROUP BY store, mac, dt
