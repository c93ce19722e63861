-- MAE, RMSE and R2 of all logged predictions, per model and target.
WITH scored AS (
    SELECT model_name,
        unnest(['wind', 'solar']) AS target,
        nullif(unnest([pow(wind_kph, 3), uv_index * (1 - cloud / 100)]), 'NaN') AS actual,
        nullif(unnest([predicted_wind_power_proxy, predicted_solar_power_proxy]), 'NaN') AS predicted
    FROM prediction_log JOIN weather_obs USING (obs_id)
)
SELECT model_name, target, count(*) AS scored_rows,
    avg(abs(actual - predicted)) AS mae, sqrt(avg(pow(actual - predicted, 2))) AS rmse,
    CASE
        WHEN count(*) = 1 THEN NULL
        WHEN min(actual) = max(actual) THEN bool_and(actual = predicted)::DOUBLE
        ELSE 1 - avg(pow(actual - predicted, 2)) / var_pop(actual)
    END AS r2_score
FROM scored
WHERE actual - predicted IS NOT NULL
GROUP BY model_name, target
