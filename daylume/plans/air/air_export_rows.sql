-- The usable lines of the air exports, with the file each came from.
WITH numbered AS (
    SELECT file_path, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (
        SELECT file_path,
            regexp_split_to_array(regexp_replace(decode(content, 'replace'), '^\x{feff}', ''), '\r?\n') AS texts
        FROM export_files WHERE kind = 'air'
    )
), split AS (
    SELECT file_path, line_no, [
        nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM numbered
), kept AS (
    SELECT file_path, list_where(line.fields, [name IS DISTINCT FROM '망' FOR name IN header.fields]) AS f
    FROM split line JOIN split header USING (file_path)
    WHERE header.line_no = 1 AND line.line_no > 1 AND len(line.fields) = len(header.fields)
)
SELECT file_path, f[1] || ' ' || f[3] AS location, as_integer(f[2]) AS station_code,
    strftime(as_hour_ending(f[4]), '%Y-%m-%d %H') AS datetime,
    as_number(f[5]) AS so2, as_number(f[6]) AS co, as_number(f[7]) AS o3, as_number(f[8]) AS no2,
    as_number(f[9]) AS pm10, as_number(f[10]) AS pm25, f[11] AS address
FROM kept WHERE len(f) = 11 AND datetime IS NOT NULL
