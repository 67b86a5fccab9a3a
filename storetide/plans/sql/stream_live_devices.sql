SELECT store, time_bucket(INTERVAL 5 MINUTE, last_seen) - to_minutes(back) AS window_start,
    count(DISTINCT mac) AS devices
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM timed_scans)
WHERE mac <> '00:00:00:00:00:00' AND received_at BETWEEN last_seen AND last_seen + INTERVAL 1 HOUR
GROUP BY ALL
