-- uses: spectro_points, action_weights
SELECT file_path, position, wl, ird, ird * ery AS ery_ird, ird * vitd AS vitd_ird, ird * actinic_uv AS actinic_ird
FROM spectro_points JOIN action_weights USING (wl)
