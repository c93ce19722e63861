-- Every value outside the limits of its column.
WITH measured AS (
    SELECT obs_id, country, column_name, value
    FROM (
        UNPIVOT weather_obs ON COLUMNS(* EXCLUDE (
            obs_id, last_updated, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
        )) INTO NAME column_name VALUE value
    )
    WHERE NOT isnan(value)
)
SELECT obs_id, column_name, value AS reading,
    if(value < if(isnan(min_valid), NULL, min_valid), 'low', 'high') AS side,
    if(side = 'low', min_valid, max_valid) AS broken_limit
FROM measured JOIN measure_limits USING (column_name)
WHERE value < if(isnan(min_valid), NULL, min_valid) OR value > if(isnan(max_valid), NULL, max_valid)
