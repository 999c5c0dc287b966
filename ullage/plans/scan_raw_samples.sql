SELECT * FROM tag_samples SEMI JOIN (${registry_cells}) USING (tag) WHERE ts::DATE = '2024-01-07'
