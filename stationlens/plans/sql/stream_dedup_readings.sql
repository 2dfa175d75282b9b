SELECT DISTINCT reading_id, station_id, city, observed_at, temperature, description,
       CASE WHEN city IS NULL OR city = '' OR observed_at IS NULL THEN 'rejected'
            WHEN received_at > observed_at + INTERVAL 48 HOUR THEN 'late' ELSE 'accepted' END AS route
FROM readings
