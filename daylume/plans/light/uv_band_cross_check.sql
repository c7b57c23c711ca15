-- uses: spectral_minute_series, uv_hours
WITH own AS (
    SELECT station_code, left(minute, 13) AS datehour, count(*) AS minutes, avg(uva) * 0.0036 AS own_uva,
        avg(uvb) * 3.6 AS own_uvb
    FROM spectral_minute_series GROUP BY 1, 2
)
SELECT station_code, datehour, minutes, own_uva, uva AS sensor_uva, own_uva / nullif(uva, 0) AS uva_ratio,
    own_uvb, uvb AS sensor_uvb, own_uvb / nullif(uvb, 0) AS uvb_ratio
FROM own LEFT JOIN uv_hours USING (station_code, datehour)
