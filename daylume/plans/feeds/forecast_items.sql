-- The items of every readable forecast reply, as text. A reply with an empty list has one row of nulls.
WITH lists AS (
    SELECT *, json_extract(try_cast(payload AS JSON), '$.response.body.items.item') AS listed
    FROM api_replies WHERE feed = 'forecast'
), items AS (
    SELECT reply_id, station_code, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM (SELECT *, list_append(json_extract(listed, '$[*]'), NULL) AS items FROM lists)
    WHERE json_type(listed) = 'ARRAY'
)
SELECT * EXCLUDE (item), (item ->> 'baseDate') || ' ' || (item ->> 'baseTime') AS issued,
    (item ->> 'fcstDate') || ' ' || (item ->> 'fcstTime') AS due, item ->> 'category' AS category,
    item ->> 'fcstValue' AS value
FROM items
