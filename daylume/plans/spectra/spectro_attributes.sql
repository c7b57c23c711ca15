-- The last value of each key in each attribute section.
-- uses: spectro_lines
WITH pairs AS (
    SELECT *, split_part(split_part(line, '=', 1), '[', 1) AS key, substr(line, strpos(line, '=') + 1) AS value
    FROM spectro_lines WHERE family <> 'data' AND contains(line, '=')
)
SELECT file_path, family, trimmed(key) AS key, arg_max(trimmed(value), line_no) AS value FROM pairs GROUP BY 1, 2, 3
