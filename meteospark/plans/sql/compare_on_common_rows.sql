-- The models' errors and ranks on the readings that all of them predicted.
WITH newest AS (
    SELECT * FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY model_name, obs_id ORDER BY prediction_id DESC) = 1
),
scored AS (
    SELECT model_name, obs_id,
        unnest(['wind', 'solar']) AS target,
        nullif(unnest([pow(wind_kph, 3), uv_index * (1 - cloud / 100)]), 'NaN') AS actual,
        nullif(unnest([predicted_wind_power_proxy, predicted_solar_power_proxy]), 'NaN') AS predicted
    FROM newest JOIN weather_obs USING (obs_id)
),
common AS (
    SELECT * FROM scored
    QUALIFY count(actual - predicted) OVER (PARTITION BY obs_id, target)
        = (SELECT count(DISTINCT model_name) FROM prediction_log)
)
SELECT target, model_name, count(*) AS common_rows,
    avg(abs(actual - predicted)) AS mae, sqrt(avg(pow(actual - predicted, 2))) AS rmse,
    CASE
        WHEN count(*) = 1 THEN NULL
        WHEN min(actual) = max(actual) THEN bool_and(actual = predicted)::DOUBLE
        ELSE 1 - avg(pow(actual - predicted, 2)) / var_pop(actual)
    END AS r2_score,
    rank() OVER (PARTITION BY target ORDER BY mae) AS mae_rank,
    rank() OVER (PARTITION BY target ORDER BY rmse) AS rmse_rank
FROM common
GROUP BY target, model_name
