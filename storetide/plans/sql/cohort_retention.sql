WITH cohorts AS (SELECT store, mac, min(week_start) AS cohort_week FROM device_days GROUP BY ALL),
sizes AS (SELECT store, cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT store, cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT mac) AS devices, cohort_size, devices / cohort_size AS retention
FROM device_days JOIN cohorts USING (store, mac) JOIN sizes USING (store, cohort_week)
GROUP BY store, cohort_week, weeks_later, cohort_size
