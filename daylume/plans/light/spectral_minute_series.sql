-- uses: measurements, spectral_summary
SELECT m.station_code, left(m.datetime, 16) AS minute, file_path,
    illum, cct, swr, mwr, lwr, narr, tuv, uva, uvb, euv, uvi, duv, auv
FROM measurements m JOIN spectral_summary USING (file_path) WHERE timed AND has_points
QUALIFY row_number() OVER (PARTITION BY m.station_code, minute ORDER BY landed_at DESC, file_path DESC) = 1
