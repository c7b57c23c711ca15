WITH items AS (
    SELECT reply_id, station_code, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS position
    FROM (SELECT *, json_extract(try_cast(payload AS JSON), '$.timeseries[*]') AS items FROM api_replies)
    WHERE feed = 'uvi'
), timed AS (
    SELECT *, try_strptime(item ->> 'uvb_date', '%Y%m%d%H%M') AS slot
    FROM items WHERE regexp_full_match(item ->> 'uvb_date', '\d{12}')
)
SELECT reply_id, position::INT AS position, station_code, strftime(slot, '%Y-%m-%d') AS date,
    strftime(slot, '%H:%M') AS time, item ->> 'site_code' AS site_code, item ->> 'tuvi' AS tuvi
FROM timed WHERE slot IS NOT NULL
