CASE WHEN isfinite(${argument}) THEN ${argument} END
