-- The points of each spectrum. A repeated wavelength keeps its first position and its last irradiance.
-- uses: spectro_lines
WITH split AS (
    SELECT file_path, line_no, string_split(line, E'\t') AS fields FROM spectro_lines WHERE family = 'data'
), numbers AS (
    SELECT file_path, line_no, as_number(fields[1]) AS wl, as_number(fields[2]) AS ird FROM split WHERE len(fields) = 2
)
SELECT file_path, (row_number() OVER (PARTITION BY file_path ORDER BY min(line_no)) - 1)::INT AS position,
    wl, arg_max(ird, line_no) AS ird
FROM numbers WHERE wl IS NOT NULL AND ird IS NOT NULL GROUP BY file_path, wl
