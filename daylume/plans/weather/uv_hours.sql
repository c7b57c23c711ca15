-- The greatest valid hourly sums of each station.
-- uses: uv_yearly_load
SELECT as_integer(station_code) AS station_code, datehour,
    max(sum_uva) FILTER (sum_uva >= 0) AS uva, max(sum_uvb) FILTER (sum_uvb >= 0) AS uvb
FROM uv_yearly_load WHERE as_hour(datehour) IS NOT NULL GROUP BY 1, 2
