-- uses: forecast_items
WITH based AS (
    SELECT *, time_bucket(INTERVAL 3 HOUR, local_time(fetched_at), TIMESTAMP '2000-01-01 02:00:00') AS base,
        base + INTERVAL 4 HOUR AS target,
        issued = strftime(base, '%Y%m%d %H00') AND due = strftime(target, '%Y%m%d %H00') AS counts
    FROM forecast_items
), counting AS (
    SELECT reply_id, station_code, hour_text(target) AS datehour, position, coalesce(value, '') AS value,
        if(counts, category, NULL) AS category
    FROM based
)
SELECT reply_id, station_code, datehour, coalesce(COLUMNS(* EXCLUDE (reply_id, station_code, datehour)), '')
FROM counting PIVOT (arg_max(value, position) FOR category IN (
    'POP' AS pop, 'PTY' AS pty, 'REH' AS reh, 'SKY' AS sky, 'T3H' AS t3h,
    'UUU' AS uuu, 'VEC' AS vec, 'VVV' AS vvv, 'WSD' AS wsd
))
