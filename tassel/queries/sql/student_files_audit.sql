-- Each school's files, lines per kind, and repeated ids.
SELECT school_id,
       count(DISTINCT file_id) AS files,
       count(*) FILTER (kind = 'header') AS header_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'wrong_width') AS wrong_width,
       count(*) FILTER (kind = 'bad_values') AS bad_values,
       count(*) FILTER (kind = 'record') AS records,
       records - count(DISTINCT try_cast(fields[1] AS BIGINT)) FILTER (kind = 'record')
           AS repeated_ids
FROM {{classified_lines}}
GROUP BY school_id
