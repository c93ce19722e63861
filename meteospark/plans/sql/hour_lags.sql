-- The latest value of each column at least 1, 6 and 24 hours before the reading.
WITH series AS (
    SELECT obs_id, location_name, last_updated AS datetime,
        if(isnan(wind_kph), NULL, wind_kph) AS wind_kph,
        if(isnan(uv_index), NULL, uv_index) AS uv_index,
        if(isnan(cloud), NULL, cloud) AS cloud_cover,
        if(isnan(temperature_celsius), NULL, temperature_celsius) AS temperature_celsius
    FROM weather_obs
    WHERE location_name IS NOT NULL AND last_updated IS NOT NULL
),
stamped AS (
    SELECT obs_id, location_name, datetime,
        if(wind_kph IS NOT NULL, {t: datetime, id: obs_id, v: wind_kph}, NULL) AS wind_kph,
        if(uv_index IS NOT NULL, {t: datetime, id: obs_id, v: uv_index}, NULL) AS uv_index,
        if(cloud_cover IS NOT NULL, {t: datetime, id: obs_id, v: cloud_cover}, NULL) AS cloud_cover,
        if(temperature_celsius IS NOT NULL, {t: datetime, id: obs_id, v: temperature_celsius}, NULL)
            AS temperature_celsius
    FROM series
)
SELECT obs_id, location_name, datetime,
    (max(wind_kph) OVER before_1h).v AS wind_kph_lag_1h,
    (max(wind_kph) OVER before_6h).v AS wind_kph_lag_6h,
    (max(wind_kph) OVER before_24h).v AS wind_kph_lag_24h,
    (max(uv_index) OVER before_1h).v AS uv_index_lag_1h,
    (max(uv_index) OVER before_6h).v AS uv_index_lag_6h,
    (max(uv_index) OVER before_24h).v AS uv_index_lag_24h,
    (max(cloud_cover) OVER before_1h).v AS cloud_cover_lag_1h,
    (max(cloud_cover) OVER before_6h).v AS cloud_cover_lag_6h,
    (max(cloud_cover) OVER before_24h).v AS cloud_cover_lag_24h,
    (max(temperature_celsius) OVER before_1h).v AS temperature_celsius_lag_1h,
    (max(temperature_celsius) OVER before_6h).v AS temperature_celsius_lag_6h,
    (max(temperature_celsius) OVER before_24h).v AS temperature_celsius_lag_24h
FROM stamped
WINDOW
    before_1h AS (PARTITION BY location_name ORDER BY datetime
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOURS PRECEDING),
    before_6h AS (PARTITION BY location_name ORDER BY datetime
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 6 HOURS PRECEDING),
    before_24h AS (PARTITION BY location_name ORDER BY datetime
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 24 HOURS PRECEDING)
