SELECT * EXCLUDE (measure) FROM wide_cells WHERE measure = 'temperature'
