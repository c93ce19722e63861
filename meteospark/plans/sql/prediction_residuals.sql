-- Actual value, clipped prediction and residual of every matched prediction and target.
WITH scored AS (
    SELECT prediction_id, model_name, obs_id,
        unnest(['wind', 'solar']) AS target,
        nullif(unnest([pow(wind_kph, 3), uv_index * (1 - cloud / 100)]), 'NaN') AS actual,
        nullif(unnest([predicted_wind_power_proxy, predicted_solar_power_proxy]), 'NaN') AS predicted
    FROM prediction_log JOIN weather_obs USING (obs_id)
),
result AS (
    SELECT * REPLACE (if(predicted < 0, 0, predicted) AS predicted),
        actual - if(predicted < 0, 0, predicted) AS residual, coalesce(predicted < 0, false) AS was_clipped
    FROM scored
)
SELECT
    prediction_id, target, model_name, obs_id, actual, predicted, residual, was_clipped
FROM result
