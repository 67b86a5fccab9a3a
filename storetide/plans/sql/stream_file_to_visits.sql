SELECT * FROM upload_visits
