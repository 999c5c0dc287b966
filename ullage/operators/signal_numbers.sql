SELECT tank, signal, ts, number
FROM (${clean_raw_samples}) JOIN (${registry_cells}) USING (tag)
WHERE number IS NOT NULL
