SELECT location_id, name, parent_id FROM locations
