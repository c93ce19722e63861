-- One row per readable record and target. A number's JSON text casts; quoted text does not.
WITH records AS (
    SELECT metrics_id, experiment_id, document, document ->> '$.model_type' AS model_type
    FROM (SELECT *, try_cast(body AS JSON) AS document FROM metrics_files WHERE json_valid(body))
    WHERE json_type(document, '$.model_type') = 'VARCHAR'
),
targets AS (
    SELECT *, unnest(['wind', 'solar']) AS target,
        unnest(json_extract(document, ['$.wind_model', '$.solar_model'])) AS scores
    FROM records
),
tuned AS (
    SELECT *, CASE
        WHEN json_type(scores, '$.best_params') = 'OBJECT' THEN json_extract(scores, '$.best_params')
        WHEN json_type(scores, '$.best_parameters') = 'OBJECT' THEN json_extract(scores, '$.best_parameters')
    END::MAP(VARCHAR, VARCHAR) AS settings
    FROM targets
    WHERE json_type(scores) = 'OBJECT'
)
SELECT metrics_id, target, experiment_id, model_type,
    try_cast(json_extract(document, '$.training_rows')::VARCHAR AS BIGINT) AS training_rows,
    try_cast(json_extract(document, '$.testing_rows')::VARCHAR AS BIGINT) AS testing_rows,
    try_cast(json_extract(scores, '$.mae')::VARCHAR AS DOUBLE) AS mae,
    try_cast(json_extract(scores, '$.rmse')::VARCHAR AS DOUBLE) AS rmse,
    try_cast(json_extract(scores, '$.r2_score')::VARCHAR AS DOUBLE) AS r2_score,
    try_cast(json_extract(scores, '$.training_time_seconds')::VARCHAR AS DOUBLE) AS training_time_seconds,
    try_cast(json_extract(scores, '$.best_cv_score')::VARCHAR AS DOUBLE) AS best_cv_score,
    try_cast(json_extract(scores, '$.selected_feature_count')::VARCHAR AS BIGINT) AS selected_feature_count,
    array_to_string([array_to_string(pair, '=') FOR pair IN list_sort([
        [regexp_replace(entry.key, '^.*__', ''), coalesce(entry.value, 'null')]
        FOR entry IN map_entries(settings)
    ])], ',') AS best_params
FROM tuned
