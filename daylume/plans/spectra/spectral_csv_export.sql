-- uses: spectral_summary
SELECT folder_of(file_path) AS folder, datetime AS time, illum, cct, swr, uva, uvb, euva, euvb, uvi, auv
FROM spectral_summary
