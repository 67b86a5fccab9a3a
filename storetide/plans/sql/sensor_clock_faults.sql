SELECT store, received_at::DATE AS dt, count(*) AS scans,
    count(*) FILTER (last_seen > received_at) AS ahead_scans,
    count(*) FILTER (last_seen < received_at - INTERVAL 365 DAY) AS reset_scans,
    (ahead_scans + reset_scans) / count(*) AS faulty_share
FROM timed_scans
WHERE last_seen IS NOT NULL
GROUP BY store, dt
HAVING faulty_share > 0
