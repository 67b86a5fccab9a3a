WITH aged AS (
    SELECT store, last_seen, last_seen > received_at AS ahead,
        last_seen < received_at - INTERVAL 365 DAY AS was_reset,
        if(ahead OR was_reset, NULL, date_sub('minute', last_seen, received_at)) AS minutes,
        received_at >= last_seen::DATE + INTERVAL 27 HOUR AS late
    FROM timed_scans
),
ranked AS (
    SELECT *, count(minutes) OVER (PARTITION BY store ORDER BY minutes) AS up_to,
        count(minutes) OVER (PARTITION BY store) AS total
    FROM aged
)
SELECT store, count(minutes) AS scans, min(minutes) FILTER (up_to * 2 >= total) AS median_minutes,
    min(minutes) FILTER (up_to * 10 >= total * 9) AS p90_minutes,
    min(minutes) FILTER (up_to * 100 >= total * 99) AS p99_minutes,
    avg(late::INT) FILTER (minutes IS NOT NULL) AS late_share,
    count(*) FILTER (last_seen IS NULL) AS untimed_scans, count(*) FILTER (ahead) AS ahead_scans,
    count(*) FILTER (was_reset) AS reset_scans
FROM ranked
GROUP BY ALL
