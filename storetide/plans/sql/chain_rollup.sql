SELECT month, level, name, count(*) AS device_days, count(DISTINCT mac) AS devices,
    count(DISTINCT store) AS active_stores
FROM (
    SELECT *, unnest(['store', 'chain', 'region', 'all']) AS level,
        unnest([store, chain, region, NULL]) AS name
    FROM device_days JOIN stores USING (store)
)
GROUP BY ALL
