WITH polls AS (
    SELECT DISTINCT feed, station_code, date_trunc('second', fetched_at) AS next_seen FROM api_replies
), pairs AS (
    SELECT feed, station_code, lag(next_seen) OVER (PARTITION BY feed, station_code ORDER BY next_seen) AS last_seen,
        next_seen
    FROM polls
)
SELECT *, (epoch(next_seen) - epoch(last_seen))::BIGINT AS seconds FROM pairs
WHERE seconds > 1.5 * CASE feed WHEN 'air' THEN 3600 WHEN 'uvi' THEN 600 WHEN 'forecast' THEN 10800 END
