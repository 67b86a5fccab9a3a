SELECT store, count(mac) AS num_devices FROM stores LEFT JOIN ever_shared USING (store) GROUP BY ALL
