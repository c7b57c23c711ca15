WITH times AS (
    SELECT reply_id, local_time(fetched_at) AS moment,
        time_bucket(INTERVAL 3 HOUR, moment, TIMESTAMP '2000-01-01 02:00:00') AS base
    FROM api_replies
)
SELECT reply_id, minute_text(moment - INTERVAL 9 HOUR) AS utc_minute, minute_text(moment) AS local_minute,
    strftime(time_bucket(INTERVAL 10 MINUTE, moment), '%H:%M') AS slot_10min,
    strftime(time_bucket(INTERVAL 30 MINUTE, moment), '%H:%M') AS slot_30min,
    strftime(base, '%Y%m%d') AS base_date, strftime(base, '%H00') AS base_time,
    minute_text(base + INTERVAL 30 MINUTE) AS request_minute,
    minute_text(base + INTERVAL 210 MINUTE) AS next_request_minute
FROM times
