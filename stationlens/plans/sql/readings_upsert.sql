SELECT station_id, observed_at, reading_id, city, temperature, description, received_at FROM current_readings
