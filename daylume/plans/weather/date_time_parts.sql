WITH pieces AS (
    SELECT station_code, datetime, string_split(datetime, ' ')[1] AS date, string_split(datetime, ' ')[2] AS time,
        string_split(date, '-') AS d, string_split(time, ':') AS t
    FROM weather_minutes
)
SELECT station_code, datetime, date, time, try_cast(as_integer(d[1]) AS INT) AS year,
    try_cast(as_integer(d[2]) AS INT) AS month, try_cast(as_integer(d[3]) AS INT) AS day,
    try_cast(as_integer(t[1]) AS INT) AS hour, try_cast(as_integer(t[2]) AS INT) AS minute,
    d[2] AS month_text, left(date, -3) AS year_month, date || ' ' || t[1] AS datehour, date || ' ' || time AS rejoined,
    CASE WHEN month BETWEEN 3 AND 5 THEN 0 WHEN month BETWEEN 6 AND 8 THEN 1 WHEN month BETWEEN 9 AND 11 THEN 2
        WHEN month > 12 THEN -1 WHEN month IS NOT NULL THEN 3 END AS season
FROM pieces
