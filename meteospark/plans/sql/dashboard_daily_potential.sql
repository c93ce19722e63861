-- Predicted and overall potential, with the mean weather, per model, country and day.
WITH newest AS (
    SELECT * FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY model_name, obs_id ORDER BY prediction_id DESC) = 1
),
days AS (
    SELECT model_name, country, last_updated::DATE AS obs_date, count(*) AS readings,
        avg(greatest(predicted_wind_power_proxy, 0)) AS wind,
        avg(greatest(predicted_solar_power_proxy, 0)) AS solar,
        avg(if(isnan(temperature_celsius), NULL, temperature_celsius)) AS mean_temperature_celsius,
        avg(if(isnan(wind_kph), NULL, wind_kph)) AS mean_wind_kph,
        avg(if(isnan(uv_index), NULL, uv_index)) AS mean_uv_index,
        avg(if(isnan(cloud), NULL, cloud)) AS mean_cloud
    FROM newest JOIN weather_obs USING (obs_id)
    WHERE NOT isnan(predicted_wind_power_proxy) AND NOT isnan(predicted_solar_power_proxy)
        AND country IS NOT NULL AND last_updated IS NOT NULL
    GROUP BY model_name, country, obs_date
),
result AS (
    SELECT * RENAME (wind AS predicted_wind, solar AS predicted_solar),
        (
            coalesce((wind - min(wind) OVER own) / nullif(max(wind) OVER own - min(wind) OVER own, 0), 0)
            + coalesce((solar - min(solar) OVER own) / nullif(max(solar) OVER own - min(solar) OVER own, 0), 0)
        ) / 2 AS overall_potential
    FROM days
    WINDOW own AS (PARTITION BY model_name)
)
SELECT
    model_name, country, obs_date, readings, predicted_wind, predicted_solar, overall_potential,
    mean_temperature_celsius, mean_wind_kph, mean_uv_index, mean_cloud
FROM result
