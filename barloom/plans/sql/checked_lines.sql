-- The CSV lines that are neither blank nor a header, with their fields and what is wrong with them.
WITH stripped AS (
    SELECT *, trim(line_text, ' ' || chr(9) || chr(13)) AS text FROM bar_csv_lines
), split AS (
    SELECT *, [trim(field, ' ' || chr(9) || chr(13)) FOR field IN string_split(text, ',')] AS f
    FROM stripped
    WHERE text <> '' AND NOT starts_with(text, 'timestamp,')
), checked AS (
    SELECT *, CASE
        WHEN len(f) <> 10 THEN 'field_count'
        WHEN NOT (regexp_full_match(f[1], '[0-9]{1,10}') AND regexp_full_match(f[2], '[0-9]{1,18}')) THEN 'bad_key'
        WHEN try_cast(f[1] AS BIGINT) % 60 <> 0 THEN 'off_grid'
        WHEN NOT list_bool_and([
            regexp_full_match(field, '([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|-?inf))?')
            FOR field IN f[3:]
        ]) THEN 'bad_number'
    END AS fault
    FROM split
)
SELECT *, coalesce(fault, CASE WHEN line_id < max(line_id) OVER same_bar THEN 'superseded' END) AS reason
FROM checked
WINDOW same_bar AS (PARTITION BY fault, try_cast(f[1] AS BIGINT), try_cast(f[2] AS BIGINT))
