coalesce(
    ${argument},
    last_value(${argument} IGNORE NULLS) OVER past
        + (last_value(${argument} IGNORE NULLS) OVER future
           - last_value(${argument} IGNORE NULLS) OVER past)
        * (row_no - max(row_no) FILTER (${argument} IS NOT NULL) OVER past)
        / (min(row_no) FILTER (${argument} IS NOT NULL) OVER future
           - max(row_no) FILTER (${argument} IS NOT NULL) OVER past),
    last_value(${argument} IGNORE NULLS) OVER past
)
