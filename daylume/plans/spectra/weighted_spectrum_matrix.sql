-- uses: measurements, weighted_spectra
WITH counted AS (
    SELECT folder_of(file_path) AS folder, datetime, max(file_path) AS file_path
    FROM measurements WHERE datetime IS NOT NULL GROUP BY 1, 2
), wavelengths AS (
    SELECT DISTINCT folder, wl FROM counted JOIN weighted_spectra USING (file_path)
)
SELECT folder, wl, map(list(datetime ORDER BY datetime), list(ery_ird ORDER BY datetime)) AS cells
FROM wavelengths JOIN counted USING (folder) LEFT JOIN weighted_spectra USING (file_path, wl) GROUP BY folder, wl
