-- The correlation of every ordered pair of measures, over the rows that have both.
WITH measured AS (
    SELECT obs_id, country, column_name, value
    FROM (
        UNPIVOT weather_obs ON COLUMNS(* EXCLUDE (
            obs_id, last_updated, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
        )) INTO NAME column_name VALUE value
    )
    WHERE NOT isnan(value)
),
measures AS (
    SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE weather_obs) WHERE column_type = 'DOUBLE'
),
points AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.value AS x, b.value AS y
    FROM measured a JOIN measured b USING (obs_id)
),
pairs AS (
    SELECT column_a, column_b, count(*) AS pair_count,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM points
    GROUP BY column_a, column_b
),
cells AS (
    SELECT column_name AS column_a, unnest((SELECT list(column_name) FROM measures)) AS column_b FROM measures
)
SELECT column_a, column_b, coalesce(pair_count, 0) AS pair_count, r
FROM cells LEFT JOIN pairs USING (column_a, column_b)
