-- Count, mean, deviation, extremes and quartiles of every measure.
WITH measured AS (
    SELECT obs_id, country, column_name, value
    FROM (
        UNPIVOT weather_obs ON COLUMNS(* EXCLUDE (
            obs_id, last_updated, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
        )) INTO NAME column_name VALUE value
    )
    WHERE NOT isnan(value)
),
measures AS (
    SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE weather_obs) WHERE column_type = 'DOUBLE'
)
SELECT column_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM measures LEFT JOIN measured USING (column_name)
GROUP BY column_name
