-- The reports of the given two-minute text readings, by run date.
WITH text_readings AS (
    SELECT *, ts::DATE AS batch, epoch_us(ts) AS reading_id, NULL::VARCHAR AS discharge
    FROM ${argument}
), readings AS (${cast_readings(text_readings)})
SELECT batch + 1 AS run_date, * EXCLUDE (batch) FROM (${batch_events})
