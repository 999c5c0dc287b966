SELECT sample_id, tank, signal, ts,
       CASE WHEN quality IS DISTINCT FROM 0 THEN raw_value END AS raw_value, quality
FROM tag_samples JOIN (${registry_cells}) USING (tag)
