SELECT tank, ts, ${signal_columns(raw_value)}
FROM (${clean_raw_samples}) JOIN (${registry_cells}) USING (tag)
GROUP BY tank, ts
