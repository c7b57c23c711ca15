-- uses: station_hour_table
WITH readings AS (
    UNPIVOT (SELECT * EXCLUDE (air_source, weather_rows) FROM station_hour_table)
    ON COLUMNS(* EXCLUDE (station_code, datehour)) INTO NAME measure VALUE value
)
SELECT season_of(datehour) AS season, right(datehour, 2)::INT AS hour, a.measure AS measure_a, b.measure AS measure_b,
    count(*) AS pairs,
    CASE WHEN count(*) >= 3 AND least(stddev_pop(a.value), stddev_pop(b.value)) >= 0.000001
        THEN corr(a.value, b.value) END AS correlation
FROM readings a JOIN readings b USING (station_code, datehour) WHERE a.measure < b.measure GROUP BY 1, 2, 3, 4
