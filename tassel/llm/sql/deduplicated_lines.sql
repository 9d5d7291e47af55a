WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), windows AS (
    SELECT *, line || chr(10) || lead(line) OVER down || chr(10) || lead(line, 2) OVER down AS three
    FROM lines
    WINDOW down AS (PARTITION BY doc_id ORDER BY line_no)
), repeats AS (
    SELECT *,
        coalesce(regexp_matches(three, '[^\x20\x09-\x0D]'), false)
            AND row_number() OVER (PARTITION BY three ORDER BY doc_id, line_no) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY line_no ROWS 2 PRECEDING) AS gone
    FROM repeats
), runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY line_no) AS opens
    FROM covered
)
SELECT doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT gone), '') AS text,
    count(*) AS n_lines,
    count(*) FILTER (gone) AS n_lines_removed,
    count(*) FILTER (opens) AS n_spans
FROM runs
GROUP BY doc_id
