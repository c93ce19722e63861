-- Every measure counted into equal-width bins.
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
layouts AS (
    SELECT column_name, count(*) AS n, min(value) AS low, max(value) - min(value) AS span,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
        ceil(greatest(log2(n) + 1, least(span * pow(n, 1 / 3) / nullif(2 * iqr, 0), 2 * sqrt(n)))) AS wanted,
        if(span = 0, 1, wanted)::INT AS k
    FROM measured
    GROUP BY column_name
),
counts AS (
    SELECT column_name, if(span = 0, 0, least(floor((value - low) * k / span + 1e-9), k - 1)) AS bin_index,
        count(*) AS values_in_bin
    FROM measured JOIN layouts USING (column_name)
    GROUP BY ALL
),
bins AS (SELECT *, unnest(range(k)) AS bin_index FROM layouts)
SELECT column_name, bins.bin_index,
    if(span = 0, low - 0.5, low + bins.bin_index * span / k) AS bin_start,
    if(span = 0, low + 0.5, low + (bins.bin_index + 1) * span / k) AS bin_end,
    coalesce(values_in_bin, 0) AS value_count
FROM bins LEFT JOIN counts USING (column_name, bin_index)
