-- Per reading, the newest feed message if there is one, else the newest archive row.
WITH messages AS (
    SELECT feed_id, received_at, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase,
        CASE WHEN regexp_full_match(last_updated, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
            AND last_updated NOT LIKE '0000%' THEN try_cast(last_updated AS TIMESTAMP) END AS last_updated,
        nullif(COLUMNS(* EXCLUDE (
            feed_id, received_at, last_updated, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
        ))::VARCHAR, 'nan')::DOUBLE
    FROM weather_feed
),
current_messages AS (
    SELECT * EXCLUDE (
        temperature_fahrenheit, feels_like_fahrenheit, wind_mph, gust_mph, pressure_in, precip_in,
        visibility_miles
    ) REPLACE (
        coalesce(temperature_celsius, (temperature_fahrenheit - 32) / 1.8) AS temperature_celsius,
        coalesce(feels_like_celsius, (feels_like_fahrenheit - 32) / 1.8) AS feels_like_celsius,
        coalesce(wind_kph, wind_mph * 1.609344) AS wind_kph,
        coalesce(gust_kph, gust_mph * 1.609344) AS gust_kph,
        coalesce(pressure_mb, pressure_in * 33.8639) AS pressure_mb,
        coalesce(precip_mm, precip_in * 25.4) AS precip_mm,
        coalesce(visibility_km, visibility_miles * 1.609344) AS visibility_km
    )
    FROM messages
    WHERE country IS NOT NULL AND location_name IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, location_name, last_updated ORDER BY feed_id DESC) = 1
),
readings AS (
    SELECT obs_id, last_updated, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase,
        nullif(COLUMNS(* EXCLUDE (
            obs_id, last_updated, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
        ))::VARCHAR, 'nan')::DOUBLE
    FROM weather_obs
),
archived AS (
    SELECT * FROM readings
    WHERE country IS NOT NULL AND location_name IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, location_name, last_updated ORDER BY obs_id DESC) = 1
),
result AS (
    SELECT m.* EXCLUDE (feed_id, received_at), feed_id AS source_id,
        if(obs_id IS NULL, 'inserted', 'updated') AS outcome
    FROM current_messages m LEFT JOIN archived USING (country, location_name, last_updated)
    UNION ALL BY NAME
    SELECT * EXCLUDE (obs_id), obs_id AS source_id, 'kept' AS outcome
    FROM archived ANTI JOIN current_messages USING (country, location_name, last_updated)
)
SELECT
    country, location_name, latitude, longitude, timezone, last_updated, temperature_celsius,
    condition_text, wind_kph, wind_degree, wind_direction, pressure_mb, precip_mm, humidity, cloud,
    feels_like_celsius, visibility_km, uv_index, gust_kph, aq_co, aq_o3, aq_no2, aq_so2, aq_pm2_5,
    aq_pm10, aq_us_epa_index, aq_gb_defra_index, sunrise, sunset, moonrise, moonset, moon_phase,
    moon_illumination, source_id, outcome
FROM result
