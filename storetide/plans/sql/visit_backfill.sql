SELECT * EXCLUDE (minutes) FROM scan_visits
