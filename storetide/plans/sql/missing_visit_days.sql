WITH due AS (
    SELECT store, unnest(range(DATE '2023-11-01', DATE '2024-03-03', INTERVAL 1 DAY))::DATE AS dt
    FROM stores
),
missing AS (
    SELECT store, dt, dt - (row_number() OVER (PARTITION BY store ORDER BY dt))::INT AS run
    FROM due ANTI JOIN stored_visits USING (store, dt)
)
SELECT store, min(dt) AS gap_start, max(dt) AS gap_end, count(*)::INT AS days
FROM missing
GROUP BY store, run
