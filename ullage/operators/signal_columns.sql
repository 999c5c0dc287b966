max(${argument}) FILTER (signal = 'temperature') AS temperature,
max(${argument}) FILTER (signal = 'level') AS level_pct,
max(${argument}) FILTER (signal = 'pump') AS pump,
max(${argument}) FILTER (signal = 'density') AS density,
max(${argument}) FILTER (signal = 'kilos') AS kilos,
max(${argument}) FILTER (signal = 'gcas') AS gcas
