-- The kept lines of the UV files, the last of each file moved to hour 23.
WITH numbered AS (
    SELECT file_path, string_split(unnest(texts), ',') AS fields, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT file_path, string_split(decode(content, 'ignore'), E'\n') AS texts FROM export_files WHERE kind = 'uv')
), kept AS (
    SELECT file_path, string_split(file_path, '/')[2] AS station_code, string_split(file_path, '_')[2] AS band,
        line_no, fields[1] AS digits, as_number(fields[2]) AS total, as_number(fields[3]) AS peak
    FROM numbered WHERE regexp_full_match(digits, '\d{10}') AND total IS NOT NULL AND peak IS NOT NULL
)
SELECT file_path, station_code, band, total, peak, digits[1:4] || '-' || digits[5:6] || '-' || digits[7:8] || ' '
    || if(line_no = max(line_no) OVER (PARTITION BY file_path), '23', digits[9:10]) AS datehour
FROM kept WHERE station_code IS NOT NULL AND band IN ('UVA', 'UVB')
