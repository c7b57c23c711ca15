WITH numbered AS (
    SELECT file_path, station_code, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT *, string_split(decode(content, 'replace'), E'\n') AS texts FROM export_files WHERE kind = 'sky')
), sectioned AS (
    SELECT *, string_split(line, ',') AS fields,
        arg_max(regexp_extract(line, 'Start : (\d{6})', 1), line_no)
            FILTER (contains(line, 'Start')) OVER so_far AS month
    FROM numbered WINDOW so_far AS (PARTITION BY file_path ORDER BY line_no)
    QUALIFY NOT bool_or(regexp_full_match(line, '[, \t\r]*')) OVER so_far
), read AS (
    SELECT file_path, station_code,
        printf('%s-%s-%02d %02d', month[1:4], month[5:6], as_integer(fields[1]),
            floor(as_integer(fields[2]) / 100)::BIGINT) AS datehour,
        try_cast(trunc(as_number(fields[3])) AS INT) AS sky
    FROM sectioned WHERE NOT contains(line, 'Start')
)
SELECT * FROM read WHERE as_hour(datehour) IS NOT NULL AND sky IS NOT NULL
