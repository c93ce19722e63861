-- The model with the lowest RMSE per country and target.
WITH newest AS (
    SELECT * FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY model_name, obs_id ORDER BY prediction_id DESC) = 1
),
scored AS (
    SELECT model_name, country,
        unnest(['wind', 'solar']) AS target,
        nullif(unnest([pow(wind_kph, 3), uv_index * (1 - cloud / 100)]), 'NaN') AS actual,
        nullif(unnest([predicted_wind_power_proxy, predicted_solar_power_proxy]), 'NaN') AS predicted
    FROM newest JOIN weather_obs USING (obs_id)
),
result AS (
    SELECT country, target, model_name,
        avg(abs(actual - predicted)) AS mae, sqrt(avg(pow(actual - predicted, 2))) AS rmse,
        count(*) AS scored_rows, count(*) OVER (PARTITION BY country, target) AS models_compared
    FROM scored
    WHERE country IS NOT NULL AND actual - predicted IS NOT NULL
    GROUP BY country, target, model_name
    QUALIFY row_number() OVER (PARTITION BY country, target ORDER BY rmse, model_name) = 1
)
SELECT
    country, target, model_name, rmse, mae, scored_rows, models_compared
FROM result
