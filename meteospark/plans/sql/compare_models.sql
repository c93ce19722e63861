-- The ranks of each experiment's newest run per model type.
WITH records AS (
    SELECT metrics_id, experiment_id, document, document ->> '$.model_type' AS model_type
    FROM (SELECT *, try_cast(body AS JSON) AS document FROM metrics_files WHERE json_valid(body))
    WHERE json_type(document, '$.model_type') = 'VARCHAR'
),
newest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY experiment_id, model_type ORDER BY metrics_id DESC) = 1
),
targets AS (
    SELECT *, unnest(['wind', 'solar']) AS target,
        unnest(json_extract(document, ['$.wind_model', '$.solar_model'])) AS scores
    FROM newest
),
runs AS (
    SELECT experiment_id, target, model_type, metrics_id,
        try_cast(json_extract(scores, '$.mae')::VARCHAR AS DOUBLE) AS mae,
        try_cast(json_extract(scores, '$.rmse')::VARCHAR AS DOUBLE) AS rmse,
        try_cast(json_extract(scores, '$.r2_score')::VARCHAR AS DOUBLE) AS r2_score,
        try_cast(json_extract(document, '$.training_rows')::VARCHAR AS BIGINT) AS training_rows,
        try_cast(json_extract(document, '$.testing_rows')::VARCHAR AS BIGINT) AS testing_rows
    FROM targets
    WHERE json_type(scores) = 'OBJECT'
)
SELECT * EXCLUDE (training_rows, testing_rows),
    if(mae IS NULL, NULL, rank() OVER (rivals ORDER BY mae NULLS LAST)) AS mae_rank,
    if(rmse IS NULL, NULL, rank() OVER (rivals ORDER BY rmse NULLS LAST)) AS rmse_rank,
    if(r2_score IS NULL, NULL, rank() OVER (rivals ORDER BY r2_score DESC NULLS LAST)) AS r2_rank,
    rmse IS NOT NULL AND row_number() OVER (rivals ORDER BY rmse NULLS LAST, model_type) = 1 AS is_best,
    bool_and(training_rows + testing_rows IS NOT NULL) OVER rivals
        AND count(DISTINCT (training_rows, testing_rows)) OVER rivals = 1 AS same_split
FROM runs
WINDOW rivals AS (PARTITION BY experiment_id, target)
