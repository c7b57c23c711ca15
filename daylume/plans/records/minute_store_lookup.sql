SELECT station_code, qualifier, arg_max(cell_value, written_at) AS cell_value, max(written_at) AS written_at
FROM minute_cells WHERE rowkey = '2018-11-20 1200' AND family = 'sp_ird' GROUP BY 1, 2
