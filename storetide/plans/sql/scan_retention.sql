WITH counted AS (
    SELECT store, count(*) FILTER (received_at < DATE '2024-03-29') AS expired_scans,
        count(*) - expired_scans AS kept_scans,
        min(received_at) FILTER (received_at >= DATE '2024-03-29') AS oldest_kept
    FROM scans
    GROUP BY store
),
saved AS (
    SELECT store, dt, date_sub('second', min(first_seen), max(last_seen)) AS seconds
    FROM day_scans
    GROUP BY store, mac, dt
    HAVING min(received_at) < DATE '2024-03-29'
)
SELECT store, expired_scans, kept_scans, oldest_kept, count(dt) AS saved_visits,
    coalesce(sum(seconds), 0)::BIGINT AS saved_seconds
FROM counted LEFT JOIN saved USING (store)
GROUP BY ALL
