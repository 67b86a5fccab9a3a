SELECT store, dt, sha256('example-secret|' || mac) AS token, first_seen, last_seen, power
FROM stored_visits
