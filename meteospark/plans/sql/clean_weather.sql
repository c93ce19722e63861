-- The newest message about each reading, with impossible values and gaps replaced by the location's
-- median or most frequent text.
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
numbers AS (
    SELECT feed_id, column_name,
        if((value < min_valid AND NOT isnan(min_valid)) OR value > max_valid, NULL, value) AS valid,
        coalesce(valid, median(valid) OVER (PARTITION BY country, location_name, column_name)) AS filled
    FROM current_messages UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        COLUMNS(* EXCLUDE (
            feed_id, received_at, last_updated, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
        ))
    )) LEFT JOIN measure_limits USING (column_name)
),
counted_texts AS (
    SELECT feed_id, country, location_name, column_name, value,
        count(value) OVER (PARTITION BY country, location_name, column_name, value) AS frequency
    FROM current_messages UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        timezone, condition_text, wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
    ))
),
texts AS (
    SELECT feed_id, column_name, coalesce(value, first_value(value) OVER (
        PARTITION BY country, location_name, column_name ORDER BY frequency DESC, value
    )) AS filled
    FROM counted_texts
)
SELECT
    feed_id, country, location_name, latitude, longitude, timezone, last_updated, temperature_celsius,
    condition_text, wind_kph, wind_degree, wind_direction, pressure_mb, precip_mm, humidity, cloud,
    feels_like_celsius, visibility_km, uv_index, gust_kph, aq_co, aq_o3, aq_no2, aq_so2, aq_pm2_5,
    aq_pm10, aq_us_epa_index, aq_gb_defra_index, sunrise, sunset, moonrise, moonset, moon_phase,
    moon_illumination
FROM (SELECT feed_id, country, location_name, last_updated FROM current_messages)
JOIN (PIVOT numbers ON column_name IN (
    'latitude', 'longitude', 'temperature_celsius', 'wind_kph', 'wind_degree', 'pressure_mb',
    'precip_mm', 'humidity', 'cloud', 'feels_like_celsius', 'visibility_km', 'uv_index', 'gust_kph',
    'aq_co', 'aq_o3', 'aq_no2', 'aq_so2', 'aq_pm2_5', 'aq_pm10', 'aq_us_epa_index', 'aq_gb_defra_index',
    'moon_illumination'
) USING first(filled) GROUP BY feed_id) USING (feed_id)
JOIN (PIVOT texts ON column_name IN (
    'timezone', 'condition_text', 'wind_direction', 'sunrise', 'sunset', 'moonrise', 'moonset',
    'moon_phase'
) USING first(filled) GROUP BY feed_id) USING (feed_id)
