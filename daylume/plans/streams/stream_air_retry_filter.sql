-- A whole archive is taken in within the filter's memory, so every repeat is seen.
-- uses: air_realtime_logger
SELECT DISTINCT * EXCLUDE (reply_id) FROM air_realtime_logger
