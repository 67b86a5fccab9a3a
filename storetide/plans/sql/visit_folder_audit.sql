WITH folders AS (
    SELECT store, dt, count(*) FILTER (ends_with(file_path, 'metadata')) AS side_rows
    FROM visit_history GROUP BY ALL
)
SELECT store, dt, side_rows, count(file_path) AS visits, count(DISTINCT file_path) AS data_files,
    visits - count(DISTINCT [mac]) FILTER (file_path IS NOT NULL) AS surplus_visits,
    visits - count(*) FILTER (first_seen::DATE = dt AND last_seen::DATE = dt) AS damaged_visits,
    surplus_visits > 0 OR damaged_visits > 0 AS needs_repair
FROM folders LEFT JOIN stored_visits USING (store, dt)
GROUP BY store, dt, side_rows
