-- uses: air_realtime_backfill
SELECT * EXCLUDE (position) FROM air_realtime_backfill
WHERE reply_id IN (SELECT reply_id FROM api_replies WHERE term = 'hourly')
QUALIFY row_number() OVER (PARTITION BY reply_id ORDER BY datehour DESC, position) = 1
