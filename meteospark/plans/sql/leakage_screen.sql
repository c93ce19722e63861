-- The correlation of every numeric predictor with wind speed and with solar potential.
WITH labels AS (
    SELECT row_id, unnest(['wind', 'solar']) AS target,
        unnest([cbrt(wind_power_proxy), solar_power_proxy]) AS label
    FROM y_train
),
pairs AS (
    SELECT target, feature, if(isnan(value), NULL, value) AS x, if(x IS NULL, NULL, label) AS y
    FROM x_train UNPIVOT INCLUDE NULLS (value FOR feature IN (
        COLUMNS(* EXCLUDE (
            row_id, datetime, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
        ))
    )) JOIN labels USING (row_id)
)
SELECT target, feature, count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r,
    coalesce(abs(r) >= 0.9, false) AS suspect
FROM pairs
GROUP BY target, feature
