-- The wind and baseline features of one build over all readings.
WITH readings AS (
    SELECT obs_id, last_updated, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase,
        nullif(COLUMNS(* EXCLUDE (
            obs_id, last_updated, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
        ))::VARCHAR, 'nan')::DOUBLE
    FROM weather_obs
),
featured AS (
    SELECT *,
        lag(wind_kph, 1) OVER recent AS wind_kph_lag_1d,
        lag(wind_kph, 2) OVER recent AS wind_kph_lag_2d,
        avg(wind_kph) OVER recent AS wind_kph_roll_mean_3d,
        avg(temperature_celsius) OVER (PARTITION BY country, last_updated) AS country_daily_mean_temp,
        count(wind_kph + uv_index + cloud + temperature_celsius) OVER recent AS complete_rows
    FROM readings
    WINDOW recent AS (PARTITION BY location_name ORDER BY last_updated NULLS LAST, obs_id ROWS 2 PRECEDING)
)
SELECT obs_id, country, location_name, last_updated AS datetime, pow(wind_kph, 3) AS wind_power_proxy,
    wind_kph_lag_1d, wind_kph_lag_2d, wind_kph_roll_mean_3d, country_daily_mean_temp
FROM featured
WHERE complete_rows = 3 AND COLUMNS(*) IS NOT NULL
