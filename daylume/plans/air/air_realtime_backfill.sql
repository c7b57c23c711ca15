WITH parsed AS (
    SELECT reply_id, station_code, try_cast(payload AS JSON) AS body, body ->> '$.parm.stationName' AS station,
        json_extract(body, '$.list[*]') AS items
    FROM api_replies WHERE feed = 'air'
), items AS (
    SELECT reply_id, station_code, station, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS position
    FROM parsed
), timed AS (
    SELECT *, regexp_extract(item ->> 'dataTime', '^(\d{4}-\d\d-\d\d \d\d):[0-5]\d$', 1).translate('- ', '') AS digits
    FROM items
)
SELECT reply_id, position::INT AS position, station_code, station,
    strftime(as_hour_ending(digits), '%Y-%m-%d %H') AS datehour,
    item ->> 'khaiGrade' AS khai_grade, item ->> 'khaiValue' AS khai_value, item ->> 'no2Value' AS no2,
    item ->> 'coValue' AS co, item ->> 'o3Value' AS o3, item ->> 'so2Value' AS so2,
    item ->> 'pm10Value' AS pm10, item ->> 'pm25Value' AS pm25
FROM timed WHERE datehour IS NOT NULL
