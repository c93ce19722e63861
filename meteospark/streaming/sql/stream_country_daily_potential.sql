-- Observed potential and weather per country and day.
SELECT country, last_updated::DATE AS obs_date, count(*) AS readings,
    avg(pow(if(isnan(wind_kph), NULL, wind_kph), 3)) AS mean_wind_power,
    avg(if(isnan(uv_index + cloud), NULL, uv_index * (1 - cloud / 100))) AS mean_solar_power,
    avg(if(isnan(temperature_celsius), NULL, temperature_celsius)) AS mean_temperature_celsius,
    avg(if(isnan(wind_kph), NULL, wind_kph)) AS mean_wind_kph
FROM weather_obs
WHERE country IS NOT NULL AND last_updated IS NOT NULL
GROUP BY country, obs_date
