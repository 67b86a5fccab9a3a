WITH RECURSIVE links AS (
    SELECT unnest([store_a, store_b]) AS store, unnest([store_b, store_a]) AS neighbour
    FROM store_pairs
    WHERE shared_devices >= 3 AND shared_devices * 20 >= least(devices_a, devices_b)
),
reachable (store, other) AS (
    SELECT store, store FROM audiences
    UNION
    SELECT r.store, neighbour FROM reachable r JOIN links ON links.store = r.other
),
areas AS (SELECT store, min(other) AS area, count(*) AS area_stores FROM reachable GROUP BY ALL)
SELECT * FROM areas JOIN (
    SELECT area, count(DISTINCT mac) AS area_devices
    FROM areas JOIN audiences USING (store) GROUP BY ALL
) USING (area)
