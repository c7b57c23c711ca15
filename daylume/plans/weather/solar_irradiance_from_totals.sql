-- uses: weather_minute_series
WITH steps AS (
    SELECT station_code, minute, solar_radiation - lag(solar_radiation) OVER the_day AS rise,
        date_diff('minute', lag(as_minute(minute)) OVER the_day, as_minute(minute))::INT AS span
    FROM weather_minute_series WHERE solar_radiation IS NOT NULL
    WINDOW the_day AS (PARTITION BY station_code, left(minute, 10) ORDER BY minute)
)
SELECT station_code, minute, span, if(rise >= 0 AND span <= 10, rise * 1000000 / (60 * span), NULL) AS irradiance
FROM steps WHERE span IS NOT NULL
