-- Labels, baselines, cyclic time, lags and rolling figures of the readings that have them all.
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
        pow(wind_kph, 3) AS wind_power_proxy,
        uv_index * (1 - cloud_cover / 100) AS solar_power_proxy,
        avg(temperature_celsius) OVER (PARTITION BY country, datetime) AS country_daily_mean_temp,
        avg(wind_kph) OVER (PARTITION BY country, datetime) AS country_daily_mean_wind,
        sin(2 * pi() * hour(datetime) / 24) AS hour_sin,
        cos(2 * pi() * hour(datetime) / 24) AS hour_cos,
        sin(2 * pi() * dayofyear(datetime) / 365.25) AS day_sin,
        cos(2 * pi() * dayofyear(datetime) / 365.25) AS day_cos,
        lag(wind_kph, 1) OVER earlier AS wind_kph_lag_1d,
        lag(wind_kph, 2) OVER earlier AS wind_kph_lag_2d,
        lag(uv_index, 1) OVER earlier AS uv_index_lag_1d,
        lag(uv_index, 2) OVER earlier AS uv_index_lag_2d,
        lag(cloud_cover, 1) OVER earlier AS cloud_cover_lag_1d,
        lag(cloud_cover, 2) OVER earlier AS cloud_cover_lag_2d,
        lag(temperature_celsius, 1) OVER earlier AS temperature_celsius_lag_1d,
        lag(temperature_celsius, 2) OVER earlier AS temperature_celsius_lag_2d,
        avg(wind_kph) OVER recent AS wind_kph_roll_mean_3d,
        coalesce(stddev_samp(wind_kph) OVER recent, 0) AS wind_kph_roll_std_3d,
        avg(temperature_celsius) OVER recent AS temperature_celsius_roll_mean_3d,
        coalesce(stddev_samp(temperature_celsius) OVER recent, 0) AS temperature_celsius_roll_std_3d
    FROM (SELECT * RENAME (last_updated AS datetime, cloud AS cloud_cover) FROM readings)
    WINDOW earlier AS (PARTITION BY location_name ORDER BY datetime NULLS LAST, obs_id),
        recent AS (PARTITION BY location_name ORDER BY datetime NULLS LAST, obs_id ROWS 2 PRECEDING)
)
SELECT
    obs_id, country, location_name, latitude, longitude, timezone, datetime, temperature_celsius,
    condition_text, wind_kph, wind_degree, wind_direction, pressure_mb, precip_mm, humidity,
    cloud_cover, feels_like_celsius, visibility_km, uv_index, gust_kph, aq_co, aq_o3, aq_no2, aq_so2,
    aq_pm2_5, aq_pm10, aq_us_epa_index, aq_gb_defra_index, sunrise, sunset, moonrise, moonset,
    moon_phase, moon_illumination, wind_power_proxy, solar_power_proxy, country_daily_mean_temp,
    country_daily_mean_wind, hour_sin, hour_cos, day_sin, day_cos, wind_kph_lag_1d, wind_kph_lag_2d,
    uv_index_lag_1d, uv_index_lag_2d, cloud_cover_lag_1d, cloud_cover_lag_2d,
    temperature_celsius_lag_1d, temperature_celsius_lag_2d, wind_kph_roll_mean_3d, wind_kph_roll_std_3d,
    temperature_celsius_roll_mean_3d, temperature_celsius_roll_std_3d
FROM featured WHERE COLUMNS(*) IS NOT NULL
