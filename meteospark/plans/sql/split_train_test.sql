-- The side of every complete feature row, by its country's 80 percent cutoff.
WITH readings AS (
    SELECT obs_id, last_updated, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase,
        nullif(COLUMNS(* EXCLUDE (
            obs_id, last_updated, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
        ))::VARCHAR, 'nan')::DOUBLE
    FROM weather_obs
),
counted AS (
    SELECT *, count(wind_kph + uv_index + cloud + temperature_celsius) OVER recent AS complete_rows
    FROM readings
    WINDOW recent AS (PARTITION BY location_name ORDER BY last_updated NULLS LAST, obs_id ROWS 2 PRECEDING)
),
features AS (SELECT * FROM counted WHERE complete_rows = 3 AND COLUMNS(*) IS NOT NULL),
cutoffs AS (
    SELECT country,
        list_sort(list(last_updated))[least(greatest(count(*) * 4 // 5, 1), count(*) - 1) + 1] AS cutoff
    FROM features
    GROUP BY country
)
SELECT obs_id, country, location_name, last_updated AS datetime, cutoff AS cutoff_datetime,
    if(last_updated < cutoff, 'train', 'test') AS split,
    pow(wind_kph, 3) AS wind_power_proxy, uv_index * (1 - cloud / 100) AS solar_power_proxy
FROM features JOIN cutoffs USING (country)
