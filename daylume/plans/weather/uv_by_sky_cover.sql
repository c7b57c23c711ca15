-- uses: uv_hours, sky_hours
WITH means AS (
    SELECT season_of(datehour) AS season, right(datehour, 2)::INT AS hour, sky, count(*) AS hours,
        avg(uva) AS mean_uva, avg(uvb) AS mean_uvb
    FROM uv_hours JOIN sky_hours USING (station_code, datehour) WHERE uva IS NOT NULL AND uvb IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.mean_uva / nullif(clear.mean_uva, 0) AS uva_factor, m.mean_uvb / nullif(clear.mean_uvb, 0) AS uvb_factor
FROM means m LEFT JOIN means clear ON clear.season = m.season AND clear.hour = m.hour AND clear.sky = 1
