WITH judged AS (
    SELECT *,
        CASE WHEN first_seen IS NULL OR last_seen IS NULL THEN 'bad_time'
            WHEN last_seen < first_seen THEN 'reversed'
            WHEN last_seen > received_at THEN 'future'
            WHEN first_seen::DATE <> last_seen::DATE THEN 'crosses_midnight'
            WHEN mac IS NULL OR mac = '00:00:00:00:00:00' THEN 'no_mac'
            WHEN NOT regexp_full_match(mac, '([0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}') THEN 'bad_mac'
            ELSE 'ok' END AS reason
    FROM timed_scans
)
SELECT store, reason, count(*) AS scans,
    count(DISTINCT (mac, first_text, last_text, power)) AS distinct_scans,
    count(*) / sum(count(*)) OVER (PARTITION BY store) AS share
FROM judged
GROUP BY store, reason
