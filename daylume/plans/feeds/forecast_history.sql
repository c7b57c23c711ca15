-- uses: forecast_items
WITH newest AS (
    SELECT station_code, try_strptime(issued, '%Y%m%d %H00') AS base, try_strptime(due, '%Y%m%d %H00') AS target,
        category, as_number(value) AS number
    FROM forecast_items
    WHERE regexp_full_match(issued || due, '(\d{8} \d\d00){2}') AND base IS NOT NULL AND target IS NOT NULL
        AND category IN ('POP', 'PTY', 'REH', 'SKY', 'T3H', 'UUU', 'VEC', 'VVV', 'WSD')
    QUALIFY row_number() OVER (
        PARTITION BY station_code, issued, due, category ORDER BY fetched_at DESC, reply_id DESC, position DESC
    ) = 1
)
SELECT station_code, hour_text(base) AS base_datehour, hour_text(target) AS datehour,
    date_diff('hour', base, target)::INT AS lead_hours, pop, pty, reh, sky, t3h, uuu, vec, vvv, wsd,
    t3h - lag(t3h) OVER (PARTITION BY station_code, target ORDER BY base) AS t3h_change
FROM (SELECT * REPLACE (lower(category) AS category) FROM newest)
PIVOT (max(number) FOR category IN ('pop', 'pty', 'reh', 'sky', 't3h', 'uuu', 'vec', 'vvv', 'wsd'))
