-- The numeric predictors of both sides, standardized by train's mean and population deviation.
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
scales AS (
    SELECT column_name, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM numbers
    WHERE split = 'train'
    GROUP BY column_name
),
scaled AS (SELECT *, (value - mean) / deviation AS z FROM numbers LEFT JOIN scales USING (column_name))
PIVOT scaled ON column_name IN (
    'latitude', 'longitude', 'temperature_celsius', 'wind_degree', 'pressure_mb', 'precip_mm',
    'humidity', 'feels_like_celsius', 'visibility_km', 'gust_kph', 'aq_co', 'aq_o3', 'aq_no2', 'aq_so2',
    'aq_pm2_5', 'aq_pm10', 'aq_us_epa_index', 'aq_gb_defra_index', 'moon_illumination',
    'country_daily_mean_temp', 'hour_sin', 'hour_cos', 'day_sin', 'day_cos', 'wind_kph_lag_1d',
    'wind_kph_lag_2d', 'uv_index_lag_1d', 'uv_index_lag_2d', 'cloud_cover_lag_1d', 'cloud_cover_lag_2d',
    'temperature_celsius_lag_1d', 'temperature_celsius_lag_2d', 'temperature_celsius_roll_mean_3d',
    'temperature_celsius_roll_std_3d'
) USING first(z) GROUP BY split, row_id
