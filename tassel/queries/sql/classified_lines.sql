-- Each delivered line with its fields and its kind.
SELECT *,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN line_text = '' THEN 'blank'
            WHEN len(fields) <> 18 THEN 'wrong_width'
            WHEN fields[1] IS NULL OR list_contains(valid, false) THEN 'bad_values'
            ELSE 'record' END AS kind
FROM (
    SELECT *, list_transform(fields, lambda f, i: CASE
        WHEN f IS NULL OR i >= 18 THEN true
        WHEN i = 1
            THEN regexp_full_match(f, '[+-]?[0-9]+') AND try_cast(f AS BIGINT) IS NOT NULL
        WHEN i IN (2, 3, 6, 7, 8, 9, 10, 11, 12)
            THEN regexp_full_match(f, '[+-]?[0-9]+') AND try_cast(f AS INTEGER) IS NOT NULL
        ELSE regexp_full_match(f, 'NaN|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        END) AS valid
    FROM {{line_fields}}
)
