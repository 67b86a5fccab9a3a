SELECT store, week_start, count(mac) AS num_devices
FROM (SELECT DISTINCT store, week_start FROM listed_visits)
LEFT JOIN weekly_shared USING (store, week_start)
GROUP BY ALL
