SELECT DISTINCT * FROM weather_minutes
