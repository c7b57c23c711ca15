-- uses: measurements, measurement_cells, spectro_points, spectral_summary
WITH ranked AS (
    SELECT *, list_position(['general_information', 'measurement_conditions', 'results'], family) AS trust
    FROM measurement_cells
), reported AS (
    SELECT file_path, arg_max(value, trust) FILTER (key = 'CCDTemperature') AS ccd,
        arg_max(value, trust) FILTER (key = 'UVA') AS uva_text, as_number(uva_text) AS own_uva
    FROM ranked GROUP BY file_path
), noise AS (
    SELECT file_path, count(*) AS points, count(*) FILTER (ird < 0) AS negative FROM spectro_points GROUP BY file_path
)
SELECT f.station_code, folder_of(file_path) AS folder, count(*) AS files, count(timed) AS valid_files,
    count(*) FILTER (timed) AS timed_files, count(*) FILTER (NOT has_points) AS empty_spectra,
    avg(as_number(ccd)) AS mean_ccd_temp, max(as_number(ccd)) AS max_ccd_temp,
    sum(negative) / sum(points) AS negative_share,
    median(uva / own_uva) FILTER (uva > 0 AND own_uva > 0) AS median_uva_ratio
FROM spectro_files f
LEFT JOIN measurements USING (file_path) LEFT JOIN reported USING (file_path)
LEFT JOIN noise USING (file_path) LEFT JOIN spectral_summary USING (file_path)
GROUP BY 1, 2
