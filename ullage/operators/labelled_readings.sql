WITH pumped AS (
    SELECT f.* REPLACE (p.pump AS pump), f.kilos / nullif(f.level_pct, 0) AS kg_per_pct
    FROM (${filled_readings}) f JOIN (${combined_pumps}) p USING (batch, tank, reading_id)
)
SELECT *, avg(kg_per_pct) OVER (PARTITION BY batch, tank) AS series_kg_per_pct
FROM (${cycles(pumped)})
