-- The values one and two rows earlier in the location's series.
WITH series AS (
    SELECT obs_id, location_name, last_updated AS datetime,
        if(isnan(wind_kph), NULL, wind_kph) AS wind_kph,
        if(isnan(uv_index), NULL, uv_index) AS uv_index,
        if(isnan(cloud), NULL, cloud) AS cloud_cover,
        if(isnan(temperature_celsius), NULL, temperature_celsius) AS temperature_celsius
    FROM weather_obs
    WHERE location_name IS NOT NULL AND last_updated IS NOT NULL
)
SELECT obs_id, location_name, datetime,
    lag(wind_kph, 1) OVER earlier AS wind_kph_lag_1d,
    lag(wind_kph, 2) OVER earlier AS wind_kph_lag_2d,
    lag(uv_index, 1) OVER earlier AS uv_index_lag_1d,
    lag(uv_index, 2) OVER earlier AS uv_index_lag_2d,
    lag(cloud_cover, 1) OVER earlier AS cloud_cover_lag_1d,
    lag(cloud_cover, 2) OVER earlier AS cloud_cover_lag_2d,
    lag(temperature_celsius, 1) OVER earlier AS temperature_celsius_lag_1d,
    lag(temperature_celsius, 2) OVER earlier AS temperature_celsius_lag_2d
FROM series
WINDOW earlier AS (PARTITION BY location_name ORDER BY datetime, obs_id)
