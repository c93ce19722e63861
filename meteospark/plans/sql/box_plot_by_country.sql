-- Quartiles, whiskers and outlier counts of every measure in every country.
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
boxes AS (
    SELECT country, column_name,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM measured
    GROUP BY country, column_name
)
SELECT country, column_name, count(*) AS value_count, q1, q2, q3,
    least(min(value) FILTER (value BETWEEN low AND high), q1) AS whisker_low,
    greatest(max(value) FILTER (value BETWEEN low AND high), q3) AS whisker_high,
    count(*) FILTER (value < low) AS low_outliers, count(*) FILTER (value > high) AS high_outliers
FROM measured JOIN boxes USING (country, column_name)
GROUP BY country, column_name, q1, q2, q3
