-- Each training row's place, and its run when the rows are cut into five and into two.
SELECT row_id, row_number() OVER by_id - 1 AS row_position,
    ntile(5) OVER by_id - 1 AS fold_of_5, ntile(2) OVER by_id - 1 AS fold_of_2
FROM x_train
WINDOW by_id AS (ORDER BY row_id)
