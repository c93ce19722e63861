-- At most 5,000 evenly spaced predictions of each model.
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY prediction_id) - 1 AS row_position
    FROM prediction_log
),
sizes AS (SELECT model_name, count(*) AS n, least(count(*), 5000) AS m FROM placed GROUP BY model_name),
kept AS (SELECT model_name, unnest(range(m)) * (n - 1) // greatest(m - 1, 1) AS row_position FROM sizes)
SELECT prediction_id, model_name, row_position,
    pow(if(isnan(wind_kph), NULL, wind_kph), 3) AS actual_wind,
    if(isnan(predicted_wind_power_proxy), NULL, predicted_wind_power_proxy) AS predicted_wind,
    if(isnan(uv_index + cloud), NULL, uv_index * (1 - cloud / 100)) AS actual_solar,
    if(isnan(predicted_solar_power_proxy), NULL, predicted_solar_power_proxy) AS predicted_solar
FROM placed JOIN kept USING (model_name, row_position) LEFT JOIN weather_obs USING (obs_id)
