WITH members AS (
    SELECT campaign_id, first_day, last_day, member.store, member.store <> c.store AS is_control
    FROM campaign_periods c
    JOIN stores own USING (store)
    JOIN stores member ON member.chain = own.chain
    WHERE member.store = c.store OR NOT EXISTS (
        FROM campaign_periods o
        WHERE o.store = member.store
            AND o.first_day <= c.last_day AND o.last_day >= c.first_day - 28
    )
),
traffic AS (
    SELECT campaign_id, store, is_control,
        sum(if(first_day - dt BETWEEN 1 AND 28, devices, 0)) AS before,
        sum(if(dt BETWEEN first_day AND last_day, devices, 0)) AS during
    FROM members LEFT JOIN daily_devices USING (store)
    GROUP BY ALL
)
SELECT campaign_id, count(*) FILTER (is_control) AS control_stores,
    sum(if(is_control, 0, before))::BIGINT AS store_before,
    sum(if(is_control, 0, during))::BIGINT AS store_during,
    sum(if(is_control, before, 0))::BIGINT AS control_before,
    sum(if(is_control, during, 0))::BIGINT AS control_during,
    store_during * control_before / nullif(store_before * control_during, 0) AS effect
FROM traffic
GROUP BY campaign_id
