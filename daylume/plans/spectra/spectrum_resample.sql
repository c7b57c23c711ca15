-- uses: spectro_points
WITH points AS (
    SELECT file_path, wl, greatest(ird, 0) AS ird FROM spectro_points
), grid AS (
    SELECT file_path, unnest(range(280, 781, 5))::DOUBLE AS wl FROM (SELECT DISTINCT file_path FROM points)
)
SELECT g.file_path, g.wl::INT AS wl,
    if(a.wl = b.wl, a.ird, a.ird + (b.ird - a.ird) * (g.wl - a.wl) / (b.wl - a.wl)) AS ird
FROM grid g
ASOF JOIN points a ON a.file_path = g.file_path AND a.wl <= g.wl
ASOF JOIN points b ON b.file_path = g.file_path AND b.wl >= g.wl
