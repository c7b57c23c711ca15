-- uses: spectro_attributes, spectral_summary
SELECT file_path, datetime, illum, uvi FROM spectral_summary
WHERE file_path IN (
    SELECT file_path FROM spectro_attributes WHERE family = 'general_information' AND key = 'Mode' AND value = 'manual'
    INTERSECT
    SELECT file_path FROM spectro_attributes
    WHERE family = 'measurement_conditions' AND key = 'Averages' AND as_number(value) = 3
)
