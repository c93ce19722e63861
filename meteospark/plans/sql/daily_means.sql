-- The mean of every measure on every day from the first reading to the last.
WITH days AS (
    SELECT last_updated::DATE AS obs_date, count(*) AS readings,
        avg(nullif(COLUMNS(* EXCLUDE (
            obs_id, last_updated, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
        ))::VARCHAR, 'nan')::DOUBLE)
    FROM weather_obs
    WHERE last_updated IS NOT NULL
    GROUP BY obs_date
),
calendar AS (
    SELECT unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date FROM days
)
SELECT * REPLACE (coalesce(readings, 0) AS readings) FROM calendar LEFT JOIN days USING (obs_date)
