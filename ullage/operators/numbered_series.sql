(SELECT *, row_number() OVER (PARTITION BY batch, tank ORDER BY ts, reading_id) AS row_no
 FROM ${argument}) r
WINDOW past AS (PARTITION BY batch, tank ORDER BY row_no),
       future AS (PARTITION BY batch, tank ORDER BY row_no DESC)
