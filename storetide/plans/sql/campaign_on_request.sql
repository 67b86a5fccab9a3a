WITH judged AS (
    SELECT *,
        CASE WHEN campaign_type IS DISTINCT FROM 'compareAll' THEN 'other_type'
            WHEN campaign_id NOT IN (SELECT campaign_id FROM dated_requests) THEN 'bad_dates'
            WHEN compare_hours IS NULL THEN 'unknown_store'
            ELSE 'served' END AS status
    FROM campaigns LEFT JOIN (
        SELECT campaign_id, coalesce(sum(visits) FILTER (during), 0) AS target_visits,
            sum(visits) AS compare_visits, count(*) FILTER (during) AS target_hours,
            count(*) AS compare_hours
        FROM campaign_hours
        GROUP BY ALL
    ) USING (campaign_id)
)
SELECT campaign_id, status, target_visits::BIGINT AS target_visits,
    compare_visits::BIGINT AS compare_visits, target_hours, compare_hours,
    status = 'served' AND 1 = row_number() OVER (
        PARTITION BY status, store, campaign_name ORDER BY requested_at DESC, campaign_id DESC
    ) AS latest
FROM judged
