-- Per target and location, the latest forecast of the model with the lowest RMSE.
WITH newest AS (
    SELECT * FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY model_name, obs_id ORDER BY prediction_id DESC) = 1
),
scored AS (
    SELECT model_name, country, location_name, obs_id, last_updated,
        temperature_celsius, wind_kph, uv_index, cloud,
        unnest(['wind', 'solar']) AS target,
        nullif(unnest([pow(wind_kph, 3), uv_index * (1 - cloud / 100)]), 'NaN') AS actual,
        nullif(unnest([predicted_wind_power_proxy, predicted_solar_power_proxy]), 'NaN') AS predicted
    FROM newest JOIN weather_obs USING (obs_id)
),
winners AS (
    SELECT target, model_name
    FROM scored
    WHERE actual - predicted IS NOT NULL
    GROUP BY target, model_name
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY avg(pow(actual - predicted, 2)), model_name) = 1
)
SELECT target, country, location_name, model_name, obs_id, last_updated AS datetime,
    greatest(predicted, 0) AS predicted,
    nullif(COLUMNS(['temperature_celsius', 'wind_kph', 'uv_index', 'cloud'])::VARCHAR, 'nan')::DOUBLE
FROM scored JOIN winners USING (target, model_name)
WHERE predicted IS NOT NULL AND country IS NOT NULL AND location_name IS NOT NULL AND last_updated IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY target, country, location_name ORDER BY last_updated DESC, obs_id DESC
) = 1
