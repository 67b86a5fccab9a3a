WITH reached AS (
    SELECT DISTINCT campaign_id, c.store, d.mac, a.first_day, c.last_day,
        a.first_day >= c.first_day AS is_new
    FROM campaign_periods c
    JOIN device_days d ON d.store = c.store AND dt BETWEEN c.first_day AND c.last_day
    JOIN audiences a ON a.store = d.store AND a.mac = d.mac
),
followed AS (
    SELECT campaign_id, mac, is_new,
        EXISTS (
            FROM device_days d WHERE d.mac = r.mac AND d.store <> r.store AND dt < r.first_day
        ) AS known_elsewhere,
        EXISTS (
            FROM device_days d
            WHERE d.mac = r.mac AND d.store = r.store AND dt - r.last_day BETWEEN 1 AND 28
        ) AS came_back
    FROM reached r
)
SELECT campaign_id, count(mac) AS devices, count(mac) FILTER (is_new) AS new_devices,
    count(mac) FILTER (is_new AND known_elsewhere) AS from_other_stores,
    count(mac) FILTER (is_new AND came_back) AS returned
FROM campaign_periods LEFT JOIN followed USING (campaign_id)
GROUP BY ALL
