-- The valid spectrometer files, with their time and whether they have points.
-- uses: spectro_lines, spectro_attributes, spectro_points
WITH clocks AS (
    SELECT file_path, max(value) FILTER (key = 'Date') || ' ' || max(value) FILTER (key = 'Time') AS raw
    FROM spectro_attributes WHERE family = 'general_information' GROUP BY file_path
)
SELECT file_path, station_code, landed_at,
    CASE WHEN regexp_full_match(raw, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):\d\d:\d\d [AP]M')
        THEN try_strptime(raw, '%m/%d/%Y %I:%M:%S %p') END AS measured_at,
    measured_at IS NOT NULL AS timed,
    coalesce(strftime(measured_at, '%Y-%m-%d %H:%M:%S'), raw) AS datetime,
    file_path IN (SELECT file_path FROM spectro_points) AS has_points
FROM spectro_files LEFT JOIN clocks USING (file_path)
WHERE file_path IN (SELECT file_path FROM spectro_lines)
