-- Both sides, with gaps filled by train's medians and most frequent texts.
WITH sides AS (
    SELECT 'train' AS split, * FROM x_train UNION ALL BY NAME SELECT 'test' AS split, * FROM x_test
),
numbers AS (
    SELECT split, row_id, column_name, if(isnan(raw), NULL, raw) AS value
    FROM sides UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        COLUMNS(* EXCLUDE (
            split, row_id, datetime, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
        ))
    ))
),
filled_numbers AS (
    SELECT split, row_id, column_name,
        coalesce(value, median(value) FILTER (split = 'train') OVER (PARTITION BY column_name)) AS filled
    FROM numbers
),
texts AS (
    SELECT split, row_id, column_name, value
    FROM sides UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        country, location_name, timezone, condition_text, wind_direction, sunrise, sunset, moonrise,
        moonset, moon_phase
    ))
),
modes AS (
    SELECT column_name, value AS most_frequent
    FROM texts
    WHERE split = 'train' AND value IS NOT NULL
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
),
filled_texts AS (
    SELECT split, row_id, column_name, coalesce(value, most_frequent) AS category
    FROM texts LEFT JOIN modes USING (column_name)
)
SELECT
    split, row_id, country, location_name, latitude, longitude, timezone, datetime, temperature_celsius,
    condition_text, wind_degree, wind_direction, pressure_mb, precip_mm, humidity, feels_like_celsius,
    visibility_km, gust_kph, aq_co, aq_o3, aq_no2, aq_so2, aq_pm2_5, aq_pm10, aq_us_epa_index,
    aq_gb_defra_index, sunrise, sunset, moonrise, moonset, moon_phase, moon_illumination,
    country_daily_mean_temp, hour_sin, hour_cos, day_sin, day_cos, wind_kph_lag_1d, wind_kph_lag_2d,
    uv_index_lag_1d, uv_index_lag_2d, cloud_cover_lag_1d, cloud_cover_lag_2d,
    temperature_celsius_lag_1d, temperature_celsius_lag_2d, temperature_celsius_roll_mean_3d,
    temperature_celsius_roll_std_3d
FROM (SELECT split, row_id, datetime FROM sides)
JOIN (PIVOT filled_numbers ON column_name IN (
    'latitude', 'longitude', 'temperature_celsius', 'wind_degree', 'pressure_mb', 'precip_mm',
    'humidity', 'feels_like_celsius', 'visibility_km', 'gust_kph', 'aq_co', 'aq_o3', 'aq_no2', 'aq_so2',
    'aq_pm2_5', 'aq_pm10', 'aq_us_epa_index', 'aq_gb_defra_index', 'moon_illumination',
    'country_daily_mean_temp', 'hour_sin', 'hour_cos', 'day_sin', 'day_cos', 'wind_kph_lag_1d',
    'wind_kph_lag_2d', 'uv_index_lag_1d', 'uv_index_lag_2d', 'cloud_cover_lag_1d', 'cloud_cover_lag_2d',
    'temperature_celsius_lag_1d', 'temperature_celsius_lag_2d', 'temperature_celsius_roll_mean_3d',
    'temperature_celsius_roll_std_3d'
) USING first(filled) GROUP BY split, row_id) USING (split, row_id)
JOIN (PIVOT filled_texts ON column_name IN (
    'country', 'location_name', 'timezone', 'condition_text', 'wind_direction', 'sunrise', 'sunset',
    'moonrise', 'moonset', 'moon_phase'
) USING first(category) GROUP BY split, row_id) USING (split, row_id)
