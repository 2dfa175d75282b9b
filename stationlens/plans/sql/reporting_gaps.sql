WITH intervals AS (
    SELECT station_id, lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS last_seen,
           observed_at AS next_seen, (epoch_us(next_seen) - epoch_us(last_seen)) // 1000000 AS gap_seconds
    FROM (SELECT DISTINCT station_id, observed_at FROM readings WHERE observed_at IS NOT NULL)
    QUALIFY last_seen IS NOT NULL
),
rhythms AS (
    SELECT station_id, gap_seconds AS usual_seconds FROM intervals GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, gap_seconds) = 1
)
SELECT * FROM intervals JOIN rhythms USING (station_id) WHERE gap_seconds > 3 * usual_seconds
