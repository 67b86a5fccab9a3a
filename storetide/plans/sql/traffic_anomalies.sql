SELECT d.store, d.dt, d.devices, median(earlier.devices)::DOUBLE AS expected,
    if(d.devices > expected, 'high', 'low') AS direction
FROM daily_devices d JOIN daily_devices earlier
    ON earlier.store = d.store AND d.dt - earlier.dt IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY d.store, d.dt, d.devices
HAVING count(*) >= 4 AND (d.devices - expected) ** 2 > 9 * expected
