-- The archive, with NaN and empty text as null.
WITH result AS (
    SELECT obs_id, last_updated,
        nullif(COLUMNS([
            'country', 'location_name', 'timezone', 'condition_text', 'wind_direction', 'sunrise', 'sunset',
            'moonrise', 'moonset', 'moon_phase'
        ]), ''),
        nullif(COLUMNS(* EXCLUDE (
            obs_id, last_updated, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
        ))::VARCHAR, 'nan')::DOUBLE
    FROM weather_obs
)
SELECT
    obs_id, country, location_name, latitude, longitude, timezone, last_updated, temperature_celsius,
    condition_text, wind_kph, wind_degree, wind_direction, pressure_mb, precip_mm, humidity, cloud,
    feels_like_celsius, visibility_km, uv_index, gust_kph, aq_co, aq_o3, aq_no2, aq_so2, aq_pm2_5,
    aq_pm10, aq_us_epa_index, aq_gb_defra_index, sunrise, sunset, moonrise, moonset, moon_phase,
    moon_illumination
FROM result
