-- uses: forecast_history, weather_minute_series
WITH errors AS (
    SELECT unnest(['temperature', 'humidity', 'wind_speed']) AS variable, season_of(datehour) AS season, lead_hours,
        unnest([t3h - temperature, reh - humidity, wsd - wind_speed]) AS error
    FROM forecast_history f JOIN weather_minute_series w
        ON w.station_code = f.station_code AND minute = datehour || ':00'
)
SELECT variable, season, lead_hours, count(*) AS pairs, avg(error) AS bias, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM errors WHERE error IS NOT NULL GROUP BY ALL
