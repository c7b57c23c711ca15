-- uses: measurements, spectrum_steps
WITH bands(band, "left", "right") AS (VALUES ('uvb', 280, 315), ('uva', 315, 400), ('visible', 380, 780)),
sums AS (
    SELECT file_path, band, weighting, sum(rect) AS rect, sum(trapezoid) AS trapezoid
    FROM spectrum_steps JOIN bands ON "left" <= wl AND wl < "right" GROUP BY ALL
), wanted AS (
    SELECT *, unnest(['none', 'ery', 'vitd', 'actinic_uv']) AS weighting
    FROM (SELECT file_path, if(has_points, 0, NULL) AS nothing, unnest(['uvb', 'uva', 'visible']) AS band
        FROM measurements)
)
SELECT file_path, band, weighting, unnest(['rect', 'trapezoid']) AS rule,
    unnest([coalesce(rect, nothing), coalesce(trapezoid, nothing)]) AS irradiance
FROM wanted LEFT JOIN sums USING (file_path, band, weighting)
