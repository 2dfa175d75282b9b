SELECT station_id, observed_at, reading_id, temperature,
       lag(temperature) OVER series AS previous_temperature, lead(temperature) OVER series AS next_temperature
FROM current_readings WHERE temperature BETWEEN 173.15 AND 373.15
WINDOW series AS (PARTITION BY station_id ORDER BY observed_at)
QUALIFY lag(observed_at) OVER series >= observed_at - INTERVAL 3 HOUR
    AND lead(observed_at) OVER series <= observed_at + INTERVAL 3 HOUR
    AND (round(temperature - previous_temperature, 2) >= 8 AND round(temperature - next_temperature, 2) >= 8
         OR round(previous_temperature - temperature, 2) >= 8 AND round(next_temperature - temperature, 2) >= 8)
