-- The area under each pair of neighbouring points but the last, for each weighting. Noisy pairs are left out.
-- uses: weighted_spectra
WITH heights AS (
    SELECT file_path, position, wl, ird, unnest(['none', 'ery', 'vitd', 'actinic_uv']) AS weighting,
        unnest([ird, ery_ird, vitd_ird, actinic_ird]) AS height
    FROM weighted_spectra
)
SELECT file_path, weighting, wl, (lead(wl) OVER points - wl) * height AS rect,
    (lead(wl) OVER points - wl) * (height + lead(height) OVER points) / 2 AS trapezoid
FROM heights WINDOW points AS (PARTITION BY file_path, weighting ORDER BY position)
QUALIFY lead(wl, 2) OVER points IS NOT NULL AND ird >= 0 AND lead(ird) OVER points >= 0
