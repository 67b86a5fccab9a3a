WITH starts AS (
    SELECT store, mac, first_seen, max(last_seen) AS ended, count(*) AS copies
    FROM device_spans
    WHERE received_at BETWEEN last_seen AND last_seen + INTERVAL 3 HOUR
    GROUP BY ALL
),
marked AS (
    SELECT *, first_seen > INTERVAL 30 MINUTE + max(ended) OVER (
        PARTITION BY store, mac ORDER BY first_seen ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS opens
    FROM starts
)
SELECT store, mac, min(first_seen) AS session_start, max(ended) AS session_end,
    sum(copies)::BIGINT AS scans
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY store, mac ORDER BY first_seen) AS stay
    FROM marked
)
GROUP BY store, mac, stay
