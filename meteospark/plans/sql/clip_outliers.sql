-- Four measures, clipped to the quartile fences of the reading's country.
WITH fenced AS (
    SELECT obs_id, country, column_name, if(isnan(raw), NULL, raw) AS value,
        quantile_cont(value, [0.25, 0.75]) FILTER (country IS NOT NULL)
            OVER (PARTITION BY country, column_name) AS q
    FROM weather_obs UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (temperature_celsius, wind_kph, gust_kph, pressure_mb)
    )
),
clipped AS (
    SELECT *, q[1] - 1.5 * (q[2] - q[1]) AS low, q[2] + 1.5 * (q[2] - q[1]) AS high,
        CASE WHEN value < low - 1e-9 THEN low WHEN value > high + 1e-9 THEN high END AS fence
    FROM fenced
)
SELECT obs_id, country,
    max(coalesce(fence, value)) FILTER (column_name = 'temperature_celsius') AS temperature_celsius,
    max(coalesce(fence, value)) FILTER (column_name = 'wind_kph') AS wind_kph,
    max(coalesce(fence, value)) FILTER (column_name = 'gust_kph') AS gust_kph,
    max(coalesce(fence, value)) FILTER (column_name = 'pressure_mb') AS pressure_mb,
    count(fence) AS clipped_count
FROM clipped
GROUP BY obs_id, country
