SELECT store, mac, first_seen, last_seen, power, min(received_at) AS received_at
FROM timed_scans
WHERE first_seen IS NOT NULL AND last_seen IS NOT NULL
GROUP BY ALL
