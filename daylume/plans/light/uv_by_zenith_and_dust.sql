-- uses: light_environment_table
WITH means AS (
    SELECT clean_day, (floor(round(solar_zenith, 6) / 10) * 10)::INT AS zenith_bin, pm10_level_of(pm10) AS pm10_level,
        count(*) AS minutes, avg(uvi) AS mean_uvi, avg(cct) AS mean_cct
    FROM light_environment_table WHERE pm10 IS NOT NULL AND zenith_bin BETWEEN 0 AND 80 GROUP BY 1, 2, 3
)
SELECT *, mean_uvi / nullif(max(mean_uvi) FILTER (pm10_level = 1) OVER (PARTITION BY clean_day, zenith_bin), 0)
    AS uvi_factor
FROM means
