-- Each reading's place by time, location and id.
SELECT obs_id, last_updated AS datetime, location_name,
    row_number() OVER (ORDER BY last_updated NULLS LAST, location_name NULLS LAST, obs_id) - 1 AS row_position
FROM weather_obs
