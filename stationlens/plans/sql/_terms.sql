WITH
-- Places
positions AS (
    SELECT city, entry_no, lat, lon FROM city_attributes
    WHERE city IS NOT NULL AND isfinite(lat) AND isfinite(lon)
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY entry_no DESC) = 1
),
anchors AS (
    SELECT zone_anchors.*, name IS NOT NULL AS known_zone, coalesce(name, 'UTC') AS clock
    FROM zone_anchors LEFT JOIN pg_timezone_names() ON name = time_zone
),
city_zones AS (
    SELECT city, anchor_no, time_zone, clock, sqrt((p.lat - a.lat) ** 2 + (p.lon - a.lon) ** 2) AS distance
    FROM positions p LEFT JOIN anchors a ON true
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY distance, anchor_no) = 1
),
nearest_places AS (
    SELECT city, place_id, nation, sqrt((p.lat - g.lat) ** 2 + (p.lon - g.lon) ** 2) AS distance
    FROM positions p LEFT JOIN (SELECT * FROM gazetteer WHERE nation IS NOT NULL) g ON true
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY distance, place_id) = 1
),
city_nations AS (
    SELECT city, coalesce(k.nation, g.nation) AS nation,
           CASE WHEN k.nation IS NOT NULL THEN 'lookup' WHEN g.nation IS NOT NULL THEN 'gazetteer' END AS nation_source
    FROM known_nations k FULL JOIN nearest_places g USING (city)
),
number AS (SELECT ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS pattern),
delivered_lines AS (
    SELECT file_name, line_no, nullif(fields[1], '') AS city, numbers[2] AS lat, numbers[3] AS lon,
           city IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AS accepted
    FROM (
        SELECT file_name, line_no, string_split(line, ',') AS fields,
               [CASE WHEN regexp_full_match(field, pattern) AND isfinite(try_cast(field AS DOUBLE))
                     THEN try_cast(field AS DOUBLE) END FOR field IN string_split(line, ',')] AS numbers
        FROM attribute_lines, number
        QUALIFY line <> '' AND line <> arg_min(line, line_no) OVER (PARTITION BY file_name)
    )
),
delivered_positions AS (
    SELECT city, lat, lon FROM delivered_lines WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY file_name DESC, line_no DESC) = 1
),

-- The archive
wide_lines AS NOT MATERIALIZED (
    SELECT 'temperature' AS measure, * FROM temperature_lines
    UNION ALL SELECT 'description', * FROM description_lines
),
headers AS (
    SELECT measure, file_name, min(line_no) AS header_no, arg_min(line, line_no) AS header,
           string_split(header, ',')[2:] AS cities
    FROM wide_lines GROUP BY measure, file_name
),
header_names AS (
    SELECT measure, file_name, header_no, generate_subscripts(cities, 1)::INT AS column_no, unnest(cities) AS city
    FROM headers
),
repeated_names AS (
    SELECT measure, file_name, city FROM header_names WHERE city <> '' GROUP BY ALL HAVING count(*) > 1
),
body_lines AS NOT MATERIALIZED (
    SELECT measure, file_name, line_no, line, string_split(line, ',')[2:] AS cells,
           CASE WHEN line <> header AND line NOT LIKE '0000%'
                 AND regexp_matches(line, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(,|$)')
                THEN try_cast(line[:19] AS TIMESTAMP) END AS observed_at,
           CASE WHEN line = header THEN 'repeated_header' WHEN line = '' THEN 'blank'
                WHEN observed_at IS NULL THEN 'bad_time' WHEN len(cells) < len(cities) THEN 'short_line'
                WHEN len(cells) > len(cities) THEN 'long_line' END AS fault
    FROM wide_lines JOIN headers USING (measure, file_name) WHERE line_no > header_no
),
wide_cells AS NOT MATERIALIZED (
    SELECT measure, file_name, line_no, column_no, city, observed_at, raw
    FROM (
        SELECT measure, file_name, line_no, observed_at,
               generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS raw
        FROM body_lines WHERE observed_at IS NOT NULL
    ) JOIN header_names USING (measure, file_name, column_no)
),
archive_descriptions AS (
    SELECT file_name, line_no, column_no, city, observed_at, raw AS description
    FROM wide_cells WHERE measure = 'description' AND city <> '' AND raw <> ''
),
archive_numbers AS (
    SELECT file_name, line_no, column_no, city, observed_at, raw,
           CASE WHEN regexp_full_match(raw, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN raw::DOUBLE END AS temperature,
           CASE WHEN temperature IS NULL THEN 'not_number'
                WHEN temperature NOT BETWEEN 173.15 AND 373.15 THEN 'out_of_range' END AS reason
    FROM wide_cells WHERE measure = 'temperature' AND city <> '' AND raw <> ''
),
archive_temperatures AS (SELECT * EXCLUDE (raw, reason) FROM archive_numbers WHERE reason IS NULL),
local_descriptions AS (
    SELECT *, timezone(clock, timezone('UTC', observed_at)) AS ts_local
    FROM archive_descriptions JOIN city_zones USING (city) WHERE clock IS NOT NULL
),
local_archive_temperatures AS (
    SELECT *, timezone(clock, timezone('UTC', observed_at)) AS ts_local
    FROM archive_temperatures JOIN city_zones USING (city) WHERE clock IS NOT NULL
),

-- The feed
feed_temperatures AS (
    SELECT * FROM readings WHERE city IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN 173.15 AND 373.15
),
national_temperatures AS (
    SELECT * FROM feed_temperatures JOIN positions USING (city) JOIN city_nations USING (city) WHERE nation IS NOT NULL
),
current_readings AS (
    SELECT * FROM readings WHERE observed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY received_at DESC, reading_id DESC) = 1
),
local_feed AS (
    SELECT *, timezone(clock, timezone('UTC', observed_at)) AS ts_local
    FROM readings JOIN city_zones USING (city) WHERE observed_at IS NOT NULL AND clock IS NOT NULL
),
local_temperatures AS (SELECT * FROM local_feed WHERE temperature BETWEEN 173.15 AND 373.15),

-- Clear skies
feed_clear_days AS (
    SELECT city, ts_local::DATE AS local_date, count(*) AS n_clear
    FROM local_feed WHERE description = 'sky is clear' GROUP BY ALL HAVING n_clear >= 18
),
feed_clear_springs AS (
    SELECT year(local_date)::INT AS year, city,
           count(*) FILTER (month(local_date) = 3)::INT AS march_days,
           count(*) FILTER (month(local_date) = 4)::INT AS april_days,
           count(*) FILTER (month(local_date) = 5)::INT AS may_days
    FROM feed_clear_days GROUP BY ALL HAVING least(march_days, april_days, may_days) >= 15
),
archive_days AS (
    SELECT city, ts_local::DATE AS local_date, count(*) AS n, count(*) FILTER (description = 'sky is clear') AS n_clear
    FROM local_descriptions GROUP BY ALL
),
archive_springs AS (
    SELECT city, year, count(*) FILTER (clear_days >= 15) = 3 AS clear_spring
    FROM (
        SELECT city, year(local_date)::INT AS year, month(local_date), count(*) FILTER (n_clear >= 18) AS clear_days
        FROM archive_days WHERE month(local_date) IN (3, 4, 5) GROUP BY ALL
    ) GROUP BY ALL
),

-- Seasons
seasons AS (SELECT unnest([1, 2, 3, 4]) AS month, 'winter' AS season UNION ALL SELECT unnest([6, 7, 8, 9]), 'summer'),
feed_midday AS (
    SELECT *, year(ts_local)::INT AS year
    FROM local_temperatures JOIN city_nations USING (city) JOIN seasons ON month = month(ts_local)
    WHERE hour(ts_local) BETWEEN 12 AND 15
),
feed_totals AS (
    SELECT city, year, nation,
           coalesce(sum(temperature) FILTER (season = 'summer'), 0) AS summer_sum,
           count(*) FILTER (season = 'summer') AS summer_count,
           coalesce(sum(temperature) FILTER (season = 'winter'), 0) AS winter_sum,
           count(*) FILTER (season = 'winter') AS winter_count
    FROM feed_midday GROUP BY ALL
),
feed_differences AS (
    SELECT city, year, nation, summer_sum / summer_count - winter_sum / winter_count AS difference
    FROM feed_totals WHERE year IN (2016, 2017) AND summer_count > 0 AND winter_count > 0
),
feed_ranks AS (
    SELECT nation, year,
           row_number() OVER (PARTITION BY nation, year ORDER BY round(difference, 9) DESC, city)::INT AS rank,
           city, difference
    FROM feed_differences WHERE nation IS NOT NULL
),
feed_leaders AS (
    SELECT now.nation, now.rank, now.city, now.difference, earlier.rank AS previous_rank
    FROM feed_ranks now LEFT JOIN feed_ranks earlier ON earlier.city = now.city AND earlier.year = 2016
    WHERE now.year = 2017 AND now.rank <= 3
),
archive_differences AS (
    SELECT city, year(ts_local)::INT AS year,
           count(*) FILTER (season = 'summer') AS summer_count,
           avg(temperature) FILTER (season = 'summer') AS summer_mean,
           count(*) FILTER (season = 'winter') AS winter_count,
           avg(temperature) FILTER (season = 'winter') AS winter_mean,
           summer_mean - winter_mean AS difference
    FROM local_archive_temperatures JOIN seasons ON month = month(ts_local)
    WHERE hour(ts_local) BETWEEN 12 AND 15 GROUP BY 1, 2
)
