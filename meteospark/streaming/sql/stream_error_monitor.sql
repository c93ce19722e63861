-- Each model's errors per target and day of the reading.
WITH scored AS (
    SELECT model_name, last_updated::DATE AS obs_date,
        unnest(['wind', 'solar']) AS target,
        nullif(unnest([pow(wind_kph, 3), uv_index * (1 - cloud / 100)]), 'NaN') AS actual,
        nullif(unnest([predicted_wind_power_proxy, predicted_solar_power_proxy]), 'NaN') AS predicted
    FROM prediction_log JOIN weather_obs USING (obs_id)
)
SELECT model_name, target, obs_date, count(*) AS scored_rows,
    avg(abs(actual - predicted)) AS mae, sqrt(avg(pow(actual - predicted, 2))) AS rmse,
    avg(actual - predicted) AS mean_residual
FROM scored
WHERE obs_date IS NOT NULL AND actual - predicted IS NOT NULL
GROUP BY model_name, target, obs_date
