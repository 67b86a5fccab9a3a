WITH week AS (
    SELECT * FROM upload_visits SEMI JOIN stores USING (store)
    WHERE dt BETWEEN DATE '2024-04-28' AND DATE '2024-05-04'
),
repeaters AS (SELECT store, mac FROM week GROUP BY ALL HAVING count(*) > 1),
shared AS (
    SELECT DISTINCT store, mac FROM week v
    WHERE (SELECT count(*) FROM stores) = 1
        OR EXISTS (FROM week o WHERE o.mac = v.mac AND o.store <> v.store)
)
SELECT s.store, count(dt) AS visits, count(DISTINCT mac) AS devices,
    (SELECT count(*) FROM repeaters r WHERE r.store = s.store) AS repeat_customers,
    avg(date_sub('minute', first_seen, last_seen)) AS duration,
    (SELECT count(c.mac) FROM shared c WHERE c.store = s.store) AS crossover
FROM stores s LEFT JOIN week USING (store)
GROUP BY s.store
