SELECT store, received_at AS silent_since,
    lead(received_at) OVER (PARTITION BY store ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT store, received_at FROM scans)
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > silent_since + INTERVAL 24 HOUR
