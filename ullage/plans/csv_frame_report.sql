WITH split AS (
    SELECT frame_id, line_no, line_no = min(line_no) OVER (PARTITION BY frame_id) AS is_header,
           CASE WHEN regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) END AS parts
    FROM csv_frame_lines
), cells AS (
    SELECT frame_id, line_no, is_header, width, place,
           CASE WHEN starts_with(part, '"') THEN replace(part[2:-2], '""', '"')
                ELSE part END AS cell
    FROM (SELECT frame_id, line_no, is_header, len(parts) AS width,
                 unnest(range(len(parts))) AS place, unnest(parts) AS part FROM split)
), headers AS (
    SELECT frame_id, width, cell AS header, min(place) AS place
    FROM cells WHERE is_header GROUP BY ALL
), named AS (
    SELECT frame_id, line_no, header, cell FROM cells JOIN headers USING (frame_id, width, place)
    WHERE NOT is_header
), timed AS (
    SELECT line_no, TRY_CAST(cell AS TIMESTAMPTZ) AS ts FROM named
    WHERE header = 'Time'
      AND regexp_full_match(cell, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d')
), labelled AS (
    SELECT *, unnest(['Level ', 'Temp. ', 'Density ', 'Kilos ', 'GCAS ', '', 'Discharge ']) AS label
    FROM named JOIN timed USING (line_no) WHERE ts IS NOT NULL
), text_readings AS (
    SELECT frame_id AS batch, line_no AS reading_id, ts, substr(header, length(label) + 1) AS tank,
           -- A tank that lacks a column is skipped just like one with bad text.
           CASE WHEN count(*) FILTER (label <> 'Discharge ') < 6 THEN 'incomplete'
                ELSE max(cell) FILTER (label = 'Level ') END AS level_pct,
           max(cell) FILTER (label = 'Temp. ') AS temperature,
           max(cell) FILTER (label = 'Density ') AS density,
           max(cell) FILTER (label = 'Kilos ') AS kilos,
           max(cell) FILTER (label = 'GCAS ') AS gcas,
           max(cell) FILTER (label = '') AS pump,
           max(cell) FILTER (label = 'Discharge ') AS discharge
    FROM labelled WHERE starts_with(header, label) GROUP BY 1, 2, 3, 4
), readings AS (${cast_readings(text_readings)})
SELECT batch AS frame_id, * EXCLUDE (batch) FROM (${batch_events})
