SELECT store, strftime(first_seen, '%H:%M')[1:4] || '0' AS "interval", count(*) AS "count"
FROM stored_visits GROUP BY ALL
