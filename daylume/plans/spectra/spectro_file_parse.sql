-- uses: measurements, spectro_attributes, spectro_points
WITH sections AS (
    SELECT file_path, family, map(list(key), list(value)) AS entries FROM spectro_attributes GROUP BY ALL
), maps AS (
    SELECT file_path,
        coalesce(any_value(entries) FILTER (family = 'measurement_conditions'), map()) AS measurement_conditions,
        coalesce(any_value(entries) FILTER (family = 'results'), map()) AS results,
        coalesce(any_value(entries) FILTER (family = 'general_information'), map()) AS general_information
    FROM measurements LEFT JOIN sections USING (file_path) GROUP BY file_path
), spectra AS (
    SELECT file_path, coalesce(list({wl: wl, ird: ird} ORDER BY position) FILTER (wl IS NOT NULL), []) AS spectrum
    FROM measurements LEFT JOIN spectro_points USING (file_path) GROUP BY file_path
)
SELECT file_path, f.station_code, timed IS NOT NULL AS valid, timed, datetime,
    measurement_conditions, results, general_information, spectrum
FROM spectro_files f
LEFT JOIN measurements USING (file_path) LEFT JOIN maps USING (file_path) LEFT JOIN spectra USING (file_path)
