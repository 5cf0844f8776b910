SELECT 1 AS run_id, * EXCLUDE (location_id), location_id FROM locations
