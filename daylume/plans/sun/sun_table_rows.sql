-- The rows of each page's position table whose last four cells are angles.
WITH bodies AS (
    SELECT *, regexp_extract_all(
        regexp_extract(html, '(?s)id="sun-height-table".*?<tbody[^>]*>(.*?)</tbody>', 1), '(?s)<tr[^>]*>(.*?)</tr>', 1
    ) AS table_rows
    FROM sun_pages
), split AS (
    SELECT page_id, kind, station_code, page_date, page_time, generate_subscripts(table_rows, 1) AS row_no,
        regexp_extract_all(unnest(table_rows), '(?s)<td[^>]*>(.*?)</td>', 1) AS cells
    FROM bodies
), angles AS (
    SELECT *, [
        regexp_extract_all(cell, '\S+')::DOUBLE[] FOR cell IN cells[-4:]
        IF regexp_full_match(cell, '\s*([-+]?\d+\s+){2}[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*')
    ] AS parts, [p[1] + p[2] / 60 + p[3] / 3600 FOR p IN parts] AS degrees
    FROM split
)
SELECT page_id, kind, station_code, page_date, page_time, row_no, cells, degrees[1] AS azimuth, degrees[2] AS altitude,
    90 - altitude AS solar_zenith, degrees[3] AS right_asc, degrees[4] AS left_asc,
    if(trimmed(cells[-3]) ^@ '-', parts[2][1] - parts[2][2] / 60 - parts[2][3] / 3600, altitude) AS signed_altitude
FROM angles WHERE len(parts) = 4
