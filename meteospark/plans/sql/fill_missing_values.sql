-- Gaps filled with the median of the location, else of the country, else of all rows.
WITH cells AS (
    SELECT obs_id, column_name, if(isnan(raw), NULL, raw) AS value,
        coalesce(
            value,
            median(value) FILTER (country IS NOT NULL AND location_name IS NOT NULL)
                OVER (PARTITION BY column_name, country, location_name),
            median(value) FILTER (country IS NOT NULL) OVER (PARTITION BY column_name, country),
            median(value) OVER (PARTITION BY column_name)
        ) AS filled
    FROM weather_obs UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        COLUMNS(* EXCLUDE (
            obs_id, last_updated, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
        ))
    ))
)
SELECT *
FROM (PIVOT cells ON column_name IN (
    'latitude', 'longitude', 'temperature_celsius', 'wind_kph', 'wind_degree', 'pressure_mb',
    'precip_mm', 'humidity', 'cloud', 'feels_like_celsius', 'visibility_km', 'uv_index', 'gust_kph',
    'aq_co', 'aq_o3', 'aq_no2', 'aq_so2', 'aq_pm2_5', 'aq_pm10', 'aq_us_epa_index', 'aq_gb_defra_index',
    'moon_illumination'
) USING first(filled) GROUP BY obs_id)
JOIN (SELECT obs_id, count(filled) - count(value) AS filled_count FROM cells GROUP BY obs_id) USING (obs_id)
