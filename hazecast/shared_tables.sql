-- Typed readings, current forecasts and the index scale, for the statements in jobs/sql and reports/sql.
WITH delivered AS NOT MATERIALIZED (
    SELECT 'daily_pollutant' AS source, * FROM daily_pollutant
    UNION ALL BY NAME SELECT 'daily_weather' AS source, * FROM daily_weather
    UNION ALL BY NAME SELECT 'daily_aqi' AS source, * FROM daily_aqi
),
typed AS NOT MATERIALIZED (
    SELECT source, parameter, site_id, poc, quantity, site_name, received_at,
           try_cast(regexp_extract(COLUMNS('^(state|county)_code$'), '^ *([0-9]{1,9}) *$', 1) AS INTEGER),
           try_cast(regexp_extract(date_local, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1) AS DATE) AS date_local,
           nullif(nullif(try_cast(regexp_extract(
               COLUMNS('^(observation_count|observation_percent|max_value|max_hour|arithmetic_mean|aqi)$'),
               '^ *([-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?) *$', 1
           ) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)
    FROM delivered
),
dated AS NOT MATERIALIZED (
    SELECT *, year(date_local)::INTEGER AS year, month(date_local)::INTEGER AS month,
           if(source = 'daily_pollutant', max_value, arithmetic_mean) AS level
    FROM typed
    WHERE year(date_local) >= 1
),
pollutant AS NOT MATERIALIZED (SELECT * FROM dated WHERE source = 'daily_pollutant'),
weather AS NOT MATERIALIZED (SELECT * FROM dated WHERE source = 'daily_weather'),
published AS NOT MATERIALIZED (SELECT * FROM dated WHERE source = 'daily_aqi'),
state_pollutant AS (SELECT * FROM pollutant WHERE state_code IS NOT NULL),
state_weather AS (SELECT * FROM weather WHERE state_code IS NOT NULL),
county_pollutant AS (SELECT * FROM pollutant WHERE state_code IS NOT NULL AND county_code IS NOT NULL),
county_weather AS (SELECT * FROM weather WHERE state_code IS NOT NULL AND county_code IS NOT NULL),
county_months AS (
    SELECT source, parameter, state_code, county_code, year, month, year * 12 + month - 1 AS month_no,
           avg(level) AS level
    FROM dated
    WHERE source <> 'daily_aqi' AND state_code IS NOT NULL AND county_code IS NOT NULL
    GROUP BY ALL
),
published_days AS (
    SELECT state_code, county_code, date_local, max(aqi) AS aqi
    FROM published
    WHERE state_code IS NOT NULL AND county_code IS NOT NULL AND aqi IS NOT NULL
    GROUP BY ALL
),
state_feature_months AS (
    SELECT *
    FROM (
        SELECT parameter, state_code, year, month,
               avg(observation_count) AS observation_count, avg(observation_percent) AS observation_percent,
               avg(max_value) AS max_value, avg(max_hour) AS max_hour, avg(arithmetic_mean) AS arithmetic_mean
        FROM state_pollutant
        GROUP BY ALL
    )
    JOIN (
        SELECT state_code, year, month,
               avg(level) FILTER (parameter = 'WIND') AS am_wind, avg(level) FILTER (parameter = 'TEMP') AS am_temp,
               avg(level) FILTER (parameter = 'RH_DP') AS am_rh, avg(level) FILTER (parameter = 'PRESS') AS am_press
        FROM state_weather
        GROUP BY ALL
        HAVING list_has_all(list(DISTINCT parameter), ['WIND', 'TEMP', 'RH_DP', 'PRESS'])
    ) USING (state_code, year, month)
),
county_feature_months AS (
    SELECT *
    FROM (
        SELECT parameter, state_code, county_code, year, month,
               avg(observation_count) AS observation_count, avg(observation_percent) AS observation_percent,
               avg(max_value) AS max_value, avg(max_hour) AS max_hour, avg(arithmetic_mean) AS arithmetic_mean
        FROM county_pollutant
        GROUP BY ALL
    )
    JOIN (
        SELECT state_code, county_code, year, month,
               avg(level) FILTER (parameter = 'WIND') AS am_wind, avg(level) FILTER (parameter = 'TEMP') AS am_temp,
               avg(level) FILTER (parameter = 'RH_DP') AS am_rh, avg(level) FILTER (parameter = 'PRESS') AS am_press
        FROM county_weather
        GROUP BY ALL
        HAVING list_has_all(list(DISTINCT parameter), ['WIND', 'TEMP', 'RH_DP', 'PRESS'])
    ) USING (state_code, county_code, year, month)
),
-- The concentrations at which each pollutant reaches the index levels 0, 51, 101, 151, 201, 301, 401 and 500.
index_knots AS (
    SELECT parameter, unnest(breakpoints)::DOUBLE AS low, unnest([0, 51, 101, 151, 201, 301, 401, 500]) AS knot
    FROM (VALUES
        ('44201', [0, 0.055, 0.071, 0.086, 0.106, 0.201]),
        ('42401', [0, 36, 76, 186, 305, 605, 805, 1005]),
        ('42101', [0, 4.5, 9.5, 12.5, 15.5, 30.5, 40.5, 50.5]),
        ('42602', [0, 54, 101, 361, 650, 1250, 1650, 2050]),
        ('88502', [0, 12.1, 35.5, 55.5, 150.5, 250.5, 350.5, 500.5]),
        ('88101', [0, 12.1, 35.5, 55.5, 150.5, 250.5, 350.5, 500.5])
    ) AS scales (parameter, breakpoints)
),
-- A concentration from low to below high has the index base + slope * (concentration - low).
index_segments AS (
    SELECT parameter AS pollutant_code, low, coalesce(lead(low) OVER rising, 'inf'::DOUBLE) AS high,
           if(lead(low) OVER rising IS NULL, knot - 1, knot) AS base,
           coalesce((lead(knot) OVER rising - knot) / (lead(low) OVER rising - low), 0) AS slope
    FROM index_knots
    WHERE low IS NOT NULL
    WINDOW rising AS (PARTITION BY parameter ORDER BY low)
),
indexed_readings AS (
    SELECT r.*, base + slope * (greatest(max_value, 0) - low) AS sub_index
    FROM county_pollutant AS r
    JOIN index_segments ON pollutant_code = parameter AND greatest(max_value, 0) >= low AND max_value < high
),
state_grid_months AS (SELECT DISTINCT state_code, year, month FROM state_grid WHERE COLUMNS(*) IS NOT NULL),
county_grid_months AS (
    SELECT DISTINCT state_code, county_code, year, month FROM county_grid WHERE COLUMNS(*) IS NOT NULL
),
state_holding AS (
    SELECT h.*, base + slope * (greatest(predicted, 0) - low) AS sub_index
    FROM (
        SELECT * REPLACE (if(isfinite(predicted), predicted, NULL) AS predicted)
        FROM state_outlooks
        WHERE state_code IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
        QUALIFY write_id = max(write_id) OVER (PARTITION BY parameter, state_code, year, month)
    ) AS h
    LEFT JOIN index_segments ON pollutant_code = parameter AND greatest(predicted, 0) >= low AND predicted < high
),
county_holding AS (
    SELECT h.*, base + slope * (greatest(predicted, 0) - low) AS sub_index
    FROM (
        SELECT * REPLACE (if(isfinite(predicted), predicted, NULL) AS predicted)
        FROM county_outlooks
        WHERE state_code IS NOT NULL AND county_code IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
        QUALIFY write_id = max(write_id) OVER (PARTITION BY parameter, state_code, county_code, year, month)
    ) AS h
    LEFT JOIN index_segments ON pollutant_code = parameter AND greatest(predicted, 0) >= low AND predicted < high
),
state_pollutant_outlook AS (
    SELECT *
    FROM (SELECT * FROM state_holding WHERE parameter IN (SELECT parameter FROM index_knots))
    FULL JOIN state_grid_months USING (state_code, year, month)
),
county_pollutant_outlook AS (
    SELECT *
    FROM (SELECT * FROM county_holding WHERE parameter IN (SELECT parameter FROM index_knots))
    FULL JOIN county_grid_months USING (state_code, county_code, year, month)
),
outlook_errors AS (
    SELECT parameter, model_name, state_code, county_code, predicted - level AS miss
    FROM (
        SELECT *
        FROM county_outlooks
        QUALIFY write_id = max(write_id) OVER (PARTITION BY model_name, parameter, state_code, county_code, year, month)
    )
    JOIN county_months USING (parameter, state_code, county_code, year, month)
    WHERE isfinite(predicted) AND level IS NOT NULL
)
