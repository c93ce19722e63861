-- The figures of the reading's country and calendar day.
SELECT obs_id, country, obs_date,
    if(placed, avg(if(isnan(temperature_celsius), NULL, temperature_celsius)) OVER same_day, NULL)
        AS country_day_mean_temp,
    if(placed, avg(if(isnan(wind_kph), NULL, wind_kph)) OVER same_day, NULL) AS country_day_mean_wind,
    if(placed, count(*) OVER same_day, NULL) AS country_day_rows
FROM (
    SELECT *, last_updated::DATE AS obs_date, country IS NOT NULL AND last_updated IS NOT NULL AS placed
    FROM weather_obs
)
WINDOW same_day AS (PARTITION BY country, obs_date)
