WITH learned AS (
    SELECT store, mac, min(received_at) AS moment
    FROM day_scans SEMI JOIN stores USING (store) GROUP BY ALL
)
SELECT own.store, own.mac,
    min(greatest(own.moment, other.moment)) FILTER (other.store <> own.store) AS shared_at,
    first(other.store ORDER BY other.moment, other.store) AS first_store
FROM learned own JOIN learned other USING (mac)
GROUP BY ALL
HAVING count(*) > 1
