-- uses: spectro_points
WITH segments AS (
    SELECT curve, wl AS lower, weight, lead(wl) OVER knots AS upper, lead(weight) OVER knots AS next_weight
    FROM action_curves WINDOW knots AS (PARTITION BY curve ORDER BY wl)
), wavelengths AS (
    SELECT DISTINCT wl FROM spectro_points
), blended AS (
    SELECT wl, curve, weight + (next_weight - weight) * (wl - lower) / (upper - lower) AS weight
    FROM wavelengths LEFT JOIN segments ON lower <= wl AND wl < upper
)
SELECT wl,
    CASE WHEN floor(wl) BETWEEN 250 AND 298 THEN 1
        WHEN floor(wl) BETWEEN 299 AND 328 THEN pow(10, 0.094 * (298 - wl))
        WHEN floor(wl) BETWEEN 329 AND 400 THEN pow(10, 0.015 * (140 - wl)) ELSE 0 END AS ery,
    coalesce(max(weight) FILTER (curve = 'vitd'), 0) AS vitd,
    coalesce((SELECT k.weight FROM action_curves k WHERE k.curve = 'vitd' AND k.wl = floor(b.wl)), 0) AS vitd_step,
    coalesce(max(weight) FILTER (curve = 'actinic_uv'), 0) AS actinic_uv
FROM blended b GROUP BY wl
