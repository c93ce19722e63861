-- Row count, mean and deviation over the location's past 24 hours, both ends included.
WITH series AS (
    SELECT obs_id, location_name, last_updated AS datetime,
        if(isnan(wind_kph), NULL, wind_kph) AS wind_kph,
        if(isnan(uv_index), NULL, uv_index) AS uv_index,
        if(isnan(cloud), NULL, cloud) AS cloud_cover,
        if(isnan(temperature_celsius), NULL, temperature_celsius) AS temperature_celsius
    FROM weather_obs
    WHERE location_name IS NOT NULL AND last_updated IS NOT NULL
)
SELECT obs_id, location_name, datetime, count(*) OVER past_day AS window_rows,
    avg(wind_kph) OVER past_day AS wind_kph_roll_mean_24h,
    coalesce(stddev_samp(wind_kph) OVER past_day, 0) AS wind_kph_roll_std_24h,
    avg(temperature_celsius) OVER past_day AS temperature_celsius_roll_mean_24h,
    coalesce(stddev_samp(temperature_celsius) OVER past_day, 0) AS temperature_celsius_roll_std_24h
FROM series
WINDOW past_day AS (PARTITION BY location_name ORDER BY datetime RANGE INTERVAL 24 HOURS PRECEDING)
