-- The paired rows of both sides.
WITH paired AS (
    SELECT 'train' AS split, * FROM x_train JOIN y_train USING (row_id)
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM x_test JOIN y_test USING (row_id)
),
without_nan AS (
    SELECT split, row_id, datetime, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase,
        nullif(COLUMNS(* EXCLUDE (
            split, row_id, datetime, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
        ))::VARCHAR, 'nan')::DOUBLE
    FROM paired
)
SELECT
    split, row_id, country, location_name, latitude, longitude, timezone, datetime, temperature_celsius,
    condition_text, wind_degree, wind_direction, pressure_mb, precip_mm, humidity, feels_like_celsius,
    visibility_km, gust_kph, aq_co, aq_o3, aq_no2, aq_so2, aq_pm2_5, aq_pm10, aq_us_epa_index,
    aq_gb_defra_index, sunrise, sunset, moonrise, moonset, moon_phase, moon_illumination,
    country_daily_mean_temp, hour_sin, hour_cos, day_sin, day_cos, wind_kph_lag_1d, wind_kph_lag_2d,
    uv_index_lag_1d, uv_index_lag_2d, cloud_cover_lag_1d, cloud_cover_lag_2d,
    temperature_celsius_lag_1d, temperature_celsius_lag_2d, temperature_celsius_roll_mean_3d,
    temperature_celsius_roll_std_3d, wind_power_proxy, solar_power_proxy
FROM without_nan
