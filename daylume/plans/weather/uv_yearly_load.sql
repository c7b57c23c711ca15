-- uses: uv_readings
SELECT station_code, datehour, a.total AS sum_uva, a.peak AS max_uva, b.total AS sum_uvb, b.peak AS max_uvb
FROM (SELECT * FROM uv_readings WHERE band = 'UVA') a
FULL JOIN (SELECT * FROM uv_readings WHERE band = 'UVB') b USING (station_code, datehour)
