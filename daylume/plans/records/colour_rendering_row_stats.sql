-- uses: measurements, spectro_attributes
WITH indices AS (
    SELECT file_path, as_number(value) AS cri
    FROM spectro_attributes WHERE family = 'results' AND regexp_full_match(key, 'CRI/CRI0[1-8]')
)
SELECT file_path, count(cri)::INT AS present,
    if(present = 8, sum(cri), NULL) AS cri_sum, if(present = 8, avg(cri), NULL) AS cri_avg,
    if(present = 8, max(cri), NULL) AS cri_max, if(present = 8, min(cri), NULL) AS cri_min
FROM measurements LEFT JOIN indices USING (file_path) GROUP BY file_path
