-- uses: air_realtime_backfill
SELECT DISTINCT * EXCLUDE (reply_id, position) FROM air_realtime_backfill
