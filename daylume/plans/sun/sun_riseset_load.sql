WITH spans AS (
    SELECT *, [
        regexp_extract(html, '<span\s[^>]*?class="(?:[^"]* )?' || name || '(?: [^"]*)?"[^>]*>([^<]*)</span>', 1)
        FOR name IN ['sunrise', 'culmination', 'sunset']
    ] AS texts,
    [shown[1:2] || ':' || shown[5:6] FOR shown IN texts
        IF regexp_full_match(shown, '([01]\d|2[0-3])시 [0-5]\d분')] AS times
    FROM sun_pages WHERE kind = 'riseset'
)
SELECT page_id, station_code, page_date::TEXT AS date, times[1] AS rise, times[2] AS culmination, times[3] AS "set"
FROM spans WHERE len(times) = 3
