-- The archive's size, each measure's mean and deviation, and the five strongest correlations.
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
ranked AS (
    SELECT row_number() OVER (ORDER BY round(abs(r), 13) DESC, a.place, b.place) AS pair_rank,
        column_a, column_b, r, if(r > 0, 'positive', 'negative') AS direction
    FROM pairs
    JOIN measures a ON a.column_name = column_a
    JOIN measures b ON b.column_name = column_b
    WHERE a.place < b.place AND r IS NOT NULL
),
spreads AS (
    SELECT column_name, avg(value) AS mean, stddev_samp(value) AS std
    FROM measures LEFT JOIN measured USING (column_name)
    GROUP BY column_name
)
SELECT 'correlation' AS statistic, column_a || ' & ' || column_b AS subject, r AS figure, direction
FROM ranked WHERE pair_rank <= 5
UNION ALL SELECT 'rows', 'weather_obs', count(*), NULL FROM weather_obs
UNION ALL SELECT 'numeric_columns', 'weather_obs', count(*), NULL FROM measures
UNION ALL SELECT 'mean', column_name, mean, NULL FROM spreads
UNION ALL SELECT 'std', column_name, std, NULL FROM spreads
