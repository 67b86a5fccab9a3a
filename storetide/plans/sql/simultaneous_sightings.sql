SELECT a.store AS store_a, b.store AS store_b, count(DISTINCT a.mac) AS devices,
    max(date_sub('second', greatest(a.first_seen, b.first_seen), least(a.last_seen, b.last_seen)))
        AS longest_overlap_seconds
FROM device_spans a JOIN device_spans b
    ON a.mac = b.mac AND a.store < b.store
    AND a.first_seen <= b.last_seen AND b.first_seen <= a.last_seen
GROUP BY ALL
