WITH weekly AS (
    SELECT store, week_start, count(DISTINCT mac) AS devices FROM device_days GROUP BY ALL
)
SELECT w.store, w.week_start, chain, w.devices, earlier.devices AS previous_devices,
    w.devices / earlier.devices AS growth,
    CASE WHEN chain IS NOT NULL
        THEN rank() OVER (PARTITION BY chain, w.week_start ORDER BY growth DESC)
    END::INT AS chain_rank
FROM weekly w
JOIN stores USING (store)
JOIN weekly earlier ON earlier.store = w.store AND earlier.week_start = w.week_start - 7
