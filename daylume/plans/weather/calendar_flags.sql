WITH days AS (
    SELECT station_code, left(datetime, 10) AS date, count(*) AS readings
    FROM weather_minutes WHERE station_code IS NOT NULL AND as_minute(datetime) IS NOT NULL GROUP BY ALL
)
SELECT *, season_of(date) AS season, is_clear_day(date) AS clean_day FROM days
