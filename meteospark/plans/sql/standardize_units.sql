-- Each message's convertible measures in metric units.
WITH messages AS (
    SELECT DISTINCT feed_id,
        nullif(COLUMNS(* EXCLUDE (
            feed_id, received_at, last_updated, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
        ))::VARCHAR, 'nan')::DOUBLE
    FROM weather_feed
)
SELECT feed_id,
    coalesce(temperature_celsius, (temperature_fahrenheit - 32) / 1.8) AS temperature_celsius,
    coalesce(feels_like_celsius, (feels_like_fahrenheit - 32) / 1.8) AS feels_like_celsius,
    coalesce(wind_kph, wind_mph * 1.609344) AS wind_kph,
    coalesce(gust_kph, gust_mph * 1.609344) AS gust_kph,
    coalesce(pressure_mb, pressure_in * 33.8639) AS pressure_mb,
    coalesce(precip_mm, precip_in * 25.4) AS precip_mm,
    coalesce(visibility_km, visibility_miles * 1.609344) AS visibility_km,
    (temperature_celsius IS NULL AND temperature_fahrenheit IS NOT NULL)::INT
        + (feels_like_celsius IS NULL AND feels_like_fahrenheit IS NOT NULL)::INT
        + (wind_kph IS NULL AND wind_mph IS NOT NULL)::INT
        + (gust_kph IS NULL AND gust_mph IS NOT NULL)::INT
        + (pressure_mb IS NULL AND pressure_in IS NOT NULL)::INT
        + (precip_mm IS NULL AND precip_in IS NOT NULL)::INT
        + (visibility_km IS NULL AND visibility_miles IS NOT NULL)::INT AS converted_count
FROM messages
