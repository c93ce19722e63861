-- Per file and column, the narrowest type that holds all fields of the lines with the header's width.
WITH lines AS (
    SELECT file_id, line_no,
        CASE WHEN len(regexp_extract_all(line_text, '"')) % 2 = 0 THEN [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1)
        ] END AS fields
    FROM csv_lines
),
headers AS (SELECT file_id, fields AS names FROM lines WHERE line_no = 1),
cells AS (
    SELECT file_id, generate_subscripts(names, 1) AS column_position, unnest(names) AS column_name,
        unnest(fields) AS field
    FROM lines JOIN headers USING (file_id)
    WHERE line_no <> 1 AND len(fields) = len(names)
)
SELECT file_id, column_position, column_name,
    CASE
        WHEN bool_and(regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (field IN ('', 'NaN')) AS missing_count
FROM cells
GROUP BY file_id, column_position, column_name
