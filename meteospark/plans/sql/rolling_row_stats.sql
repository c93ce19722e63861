-- Mean and deviation over the last three rows of the location's series.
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
    avg(wind_kph) OVER recent AS wind_kph_roll_mean_3d,
    coalesce(stddev_samp(wind_kph) OVER recent, 0) AS wind_kph_roll_std_3d,
    avg(temperature_celsius) OVER recent AS temperature_celsius_roll_mean_3d,
    coalesce(stddev_samp(temperature_celsius) OVER recent, 0) AS temperature_celsius_roll_std_3d
FROM series
WINDOW recent AS (PARTITION BY location_name ORDER BY datetime, obs_id ROWS 2 PRECEDING)
