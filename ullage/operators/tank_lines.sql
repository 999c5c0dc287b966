SELECT * FROM ${argument} WHERE tank IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY tank)
