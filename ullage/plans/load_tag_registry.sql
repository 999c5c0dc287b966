WITH sheet AS (SELECT line_no, nullif(COLUMNS(* EXCLUDE (line_no)), '') FROM tag_registry)
SELECT * FROM (
    WITH tag_registry AS (SELECT * FROM sheet)
    SELECT tank, signal, line_no, tag, replace(tag, '#', '*') AS lookup_tag FROM (${registry_cells})
)
