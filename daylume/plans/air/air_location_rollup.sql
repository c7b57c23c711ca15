-- uses: air_hourly_series
WITH scoped AS (
    SELECT station_code, pm10, pm10_level_of(pm10) AS level, unnest(['month', 'location', 'all']) AS scope,
        unnest([coalesce(location, ''), coalesce(location, ''), '*']) AS location,
        unnest([left(datehour, 7), '*', '*']) AS year_month
    FROM air_hourly_series WHERE pm10 IS NOT NULL
)
SELECT scope, location, year_month, count(DISTINCT station_code) AS stations, count(*) AS hours, avg(pm10) AS mean_pm10,
    count(*) FILTER (level = 1) AS good_hours, count(*) FILTER (level = 2) AS moderate_hours,
    count(*) FILTER (level = 3) AS bad_hours, count(*) FILTER (level = 4) AS very_bad_hours
FROM scoped GROUP BY ALL
