WITH RECURSIVE links AS (
    SELECT a.mac, b.mac AS companion
    FROM device_visits a JOIN device_visits b
        ON a.store = b.store AND a.dt = b.dt AND a.mac <> b.mac
        AND abs(date_sub('second', a.first_seen, b.first_seen)) <= 60
        AND abs(date_sub('second', a.last_seen, b.last_seen)) <= 60
    GROUP BY ALL
    HAVING count(DISTINCT (a.store, a.dt)) >= 3
),
reachable (mac, other) AS (
    SELECT mac, mac FROM links
    UNION
    SELECT r.mac, companion FROM reachable r JOIN links ON links.mac = r.other
)
SELECT mac, min(other) AS group_mac, count(*) AS group_size FROM reachable GROUP BY ALL
