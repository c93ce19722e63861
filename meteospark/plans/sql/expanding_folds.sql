-- The role of each of the last fifth of the training rows in three expanding folds.
WITH placed AS (
    SELECT row_id, count(*) OVER () // 5 AS tail_rows,
        count(*) OVER () // 5 - row_number() OVER (ORDER BY row_id DESC) AS tail_position
    FROM x_train
),
folds AS (SELECT *, tail_rows // 4 AS run, unnest([1, 2, 3]) AS fold FROM placed WHERE tail_position >= 0)
SELECT fold, row_id, tail_position,
    if(tail_position < tail_rows - (4 - fold) * run, 'train', 'validation') AS fold_role
FROM folds
WHERE run > 0 AND tail_position < tail_rows - (3 - fold) * run
