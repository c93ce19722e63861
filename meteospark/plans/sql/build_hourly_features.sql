-- Potential per location and clock hour, with the hours 1, 6 and 24 before and the past day's figures.
WITH hours AS (
    SELECT location_name, date_trunc('hour', last_updated) AS hour_start,
        avg(pow(if(isnan(wind_kph), NULL, wind_kph), 3)) AS wind,
        avg(if(isnan(uv_index + cloud), NULL, uv_index * (1 - cloud / 100))) AS solar
    FROM weather_obs
    WHERE location_name IS NOT NULL AND last_updated IS NOT NULL
    GROUP BY ALL
)
SELECT h.*,
    h1.wind AS wind_lag_1h, h6.wind AS wind_lag_6h, h24.wind AS wind_lag_24h,
    avg(h.wind) OVER past_day AS wind_mean_24h,
    coalesce(stddev_samp(h.wind) OVER past_day, 0) AS wind_std_24h,
    h1.solar AS solar_lag_1h, h6.solar AS solar_lag_6h, h24.solar AS solar_lag_24h,
    avg(h.solar) OVER past_day AS solar_mean_24h,
    coalesce(stddev_samp(h.solar) OVER past_day, 0) AS solar_std_24h,
    sin(2 * pi() * hour(h.hour_start) / 24) AS hour_sin,
    cos(2 * pi() * hour(h.hour_start) / 24) AS hour_cos,
    sin(2 * pi() * dayofyear(h.hour_start) / 365.25) AS day_sin,
    cos(2 * pi() * dayofyear(h.hour_start) / 365.25) AS day_cos
FROM hours h
LEFT JOIN hours h1
    ON h1.location_name = h.location_name AND h1.hour_start = h.hour_start - INTERVAL 1 HOURS
LEFT JOIN hours h6
    ON h6.location_name = h.location_name AND h6.hour_start = h.hour_start - INTERVAL 6 HOURS
LEFT JOIN hours h24
    ON h24.location_name = h.location_name AND h24.hour_start = h.hour_start - INTERVAL 24 HOURS
WINDOW past_day AS (PARTITION BY h.location_name ORDER BY h.hour_start RANGE INTERVAL 23 HOURS PRECEDING)
