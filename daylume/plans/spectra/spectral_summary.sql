-- uses: measurements, spectro_attributes, spectrum_steps
WITH sums AS (
    SELECT file_path,
        sum(if(weighting = 'none' AND wl >= 380 AND wl < 780, trapezoid, 0)) AS visible,
        sum(if(weighting = 'none' AND wl >= 380 AND wl < 480, trapezoid, 0)) AS short,
        sum(if(weighting = 'none' AND wl >= 480 AND wl < 560, trapezoid, 0)) AS middle,
        sum(if(weighting = 'none' AND wl >= 560 AND wl < 780, trapezoid, 0)) AS long,
        sum(if(weighting = 'none' AND wl >= 446 AND wl < 477, trapezoid, 0)) AS narrow,
        sum(if(weighting = 'none' AND wl >= 280 AND wl < 400, trapezoid, 0)) AS tuv,
        sum(if(weighting = 'none' AND wl >= 315 AND wl < 400, trapezoid, 0)) AS uva,
        sum(if(weighting = 'none' AND wl >= 280 AND wl < 315, trapezoid, 0)) AS uvb,
        sum(if(weighting = 'ery' AND wl >= 280 AND wl < 400, trapezoid, 0)) AS euv,
        sum(if(weighting = 'ery' AND wl >= 315 AND wl < 400, trapezoid, 0)) AS euva,
        sum(if(weighting = 'ery' AND wl >= 280 AND wl < 315, trapezoid, 0)) AS euvb,
        sum(if(weighting = 'vitd' AND wl >= 280 AND wl < 400, trapezoid, 0)) AS duv,
        sum(if(weighting = 'actinic_uv' AND wl >= 200 AND wl < 400, trapezoid, 0)) AS auv
    FROM measurements LEFT JOIN spectrum_steps USING (file_path) WHERE has_points GROUP BY file_path
), reported AS (
    SELECT file_path, max(as_number(value)) FILTER (key = 'Photometric') AS illum,
        max(as_number(value)) FILTER (key = 'CCT') AS cct
    FROM spectro_attributes WHERE family = 'results' GROUP BY file_path
)
SELECT file_path, station_code, datetime, illum, cct,
    if(visible = 0, 0, short / visible) AS swr, if(visible = 0, 0, middle / visible) AS mwr,
    if(visible = 0, 0, long / visible) AS lwr, if(visible = 0, 0, narrow / visible) AS narr,
    tuv, uva, uvb, euv, euva, euvb, 40 * euv AS uvi, duv,
    if(euv = 0, 0, euva / euv) AS euva_ratio, if(euv = 0, 0, euvb / euv) AS euvb_ratio, auv
FROM measurements LEFT JOIN sums USING (file_path) LEFT JOIN reported USING (file_path)
