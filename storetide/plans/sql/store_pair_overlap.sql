SELECT *, shared_devices / (devices_a + devices_b - shared_devices) AS jaccard FROM store_pairs
