-- The inputs from which the statements in this folder start.
WITH timed_scans AS (
    SELECT store, mac, power, received_at, first_seen AS first_text, last_seen AS last_text,
        try_strptime(
            regexp_extract(COLUMNS('_seen'), '^ *(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) *$', 1),
            '%Y-%m-%d %H:%M:%S'
        )
    FROM scans
),
day_scans AS (
    SELECT *, first_seen::DATE AS dt FROM timed_scans WHERE first_seen::DATE = last_seen::DATE
),
scan_visits AS (
    SELECT *, date_sub('minute', first_seen, last_seen) AS minutes
    FROM (
        SELECT store, mac, dt, min(first_seen) AS first_seen, max(last_seen) AS last_seen,
            min(power) AS power
        FROM day_scans
        GROUP BY ALL
    )
),
stored_visits AS (
    SELECT *, date_sub('minute', first_seen, last_seen) AS minutes,
        dt - dayofweek(dt)::INT AS week_start
    FROM (
        SELECT store, dt, mac, power, file_path,
            try_strptime(
                regexp_extract(COLUMNS('_seen'), '^ *(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) *$', 1),
                '%Y-%m-%d %H:%M:%S'
            )
        FROM visit_history
        WHERE NOT ends_with(file_path, 'metadata')
    )
),
listed_visits AS (
    SELECT * FROM stored_visits SEMI JOIN stores USING (store)
),
device_visits AS (
    SELECT * FROM stored_visits WHERE mac <> '00:00:00:00:00:00'
),
device_spans AS (
    SELECT * FROM timed_scans WHERE mac <> '00:00:00:00:00:00' AND first_seen <= last_seen
),
device_days AS (
    SELECT DISTINCT store, mac, dt, dt - dayofweek(dt)::INT AS week_start,
        date_trunc('month', dt)::DATE AS month
    FROM visit_history
    WHERE NOT ends_with(file_path, 'metadata') AND mac <> '00:00:00:00:00:00'
),
daily_devices AS (
    SELECT store, dt, count(*) AS devices FROM device_days GROUP BY ALL
),
audiences AS (
    SELECT store, mac, min(dt) AS first_day, count(*) OVER (PARTITION BY store) AS size
    FROM device_days
    GROUP BY store, mac
),
store_pairs AS (
    SELECT a.store AS store_a, b.store AS store_b, count(*) AS shared_devices,
        a.size AS devices_a, b.size AS devices_b
    FROM audiences a JOIN audiences b ON a.mac = b.mac AND a.store < b.store
    GROUP BY ALL
),
weekly_shared AS (
    SELECT DISTINCT store, week_start, mac
    FROM listed_visits v
    WHERE mac IS NOT NULL AND ((SELECT count(*) FROM stores) = 1 OR EXISTS (
        FROM listed_visits o
        WHERE o.mac = v.mac AND o.week_start = v.week_start AND o.store <> v.store
    ))
),
ever_shared AS (
    SELECT store, mac
    FROM (SELECT DISTINCT store, mac FROM listed_visits WHERE mac IS NOT NULL) v
    WHERE (SELECT count(*) FROM stores) = 1
        OR EXISTS (FROM listed_visits o WHERE o.mac = v.mac AND o.store <> v.store)
),
upload_fields AS (
    SELECT file_path, store, received_at,
        [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields,
        fields[2] AS first_seen, fields[3] AS last_seen
    FROM (
        SELECT file_path, store, received_at, unnest(regexp_split_to_array(body, '[\r\n]')) AS line
        FROM scan_files
        WHERE NOT ends_with(file_path, 'metadata')
    )
    WHERE trim(line, ' ') <> ''
),
upload_lines AS (
    SELECT file_path, store, received_at,
        CASE WHEN len(fields) <> 4 THEN 'bad_fields'
            WHEN first_seen IS NULL OR last_seen IS NULL THEN 'bad_time'
            ELSE 'ok' END AS status,
        nullif(fields[1], '') AS mac, first_seen, last_seen,
        CASE WHEN regexp_full_match(fields[4], '-?\d{1,9}') THEN fields[4]::INT END AS power
    FROM (
        SELECT file_path, store, received_at, fields,
            try_strptime(
                regexp_extract(COLUMNS('_seen'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                '%Y-%m-%d %H:%M:%S'
            )
        FROM upload_fields
    )
),
upload_visits AS (
    SELECT store, mac, first_seen::DATE AS dt, min(first_seen) AS first_seen,
        max(last_seen) AS last_seen, min(power) AS power
    FROM upload_lines
    WHERE status = 'ok' AND first_seen::DATE = last_seen::DATE
    GROUP BY 1, 2, 3
),
dated_requests AS (
    SELECT campaign_id, store, try_cast(campaign_start AS DATE) AS first_day,
        try_cast(campaign_end AS DATE) AS last_day
    FROM campaigns
    WHERE campaign_type = 'compareAll'
        AND regexp_full_match(campaign_start, '\d{4}-\d\d-\d\d') AND first_day IS NOT NULL
        AND regexp_full_match(campaign_end, '\d{4}-\d\d-\d\d') AND last_day IS NOT NULL
),
campaign_periods AS (
    SELECT * FROM dated_requests WHERE first_day <= last_day
),
campaign_hours AS (
    SELECT campaign_id, hour, hour::DATE AS time, visits,
        time BETWEEN first_day AND last_day AS during
    FROM dated_requests JOIN (
        SELECT store, date_trunc('hour', first_seen) AS hour, count(*) AS visits
        FROM stored_visits
        GROUP BY ALL
    ) USING (store)
),
run_stores AS (
    SELECT DISTINCT *
    FROM (
        SELECT run_id, job, fired_at::DATE AS run_day, unnest(store_list) AS store FROM run_requests
    )
    WHERE store IS NOT NULL AND job IN ('daily', 'weekly', 'monthly')
)
